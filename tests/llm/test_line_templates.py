"""Template lines go from unrelated documents; prose and copies stay."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

from tuneledger.llm.line_templates import drop_templates

SCHEMA = "doc_id long, text string, n_dropped string, line string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words))


def test_recurring_templates_are_dropped(spark):
    rng = random.Random(2)
    notice = "user {} logged in from the {} office at {} with no further remarks"
    rows = [(i, prose(rng, 40) + "\n" + notice.format(i, prose(rng, 1), f"{i}:00") + "\n\n" + prose(rng, 30), "x", "y") for i in range(30)]
    copied = "\n".join(prose(rng, 20) for _ in range(5))
    rows += [(100 + i, copied, "x", "y") for i in range(50)]
    rows += [(None, None, None, None), (200, "", "x", "y"), (200, "", "x", "y"), (201, prose(rng, 50_000), "x", "y")]
    documents = spark.createDataFrame(rows, SCHEMA)
    result = drop_templates(documents)
    assert sorted(result.columns) == sorted(documents.columns)
    got = result.collect()
    assert len(got) == len(rows)
    texts = {r.doc_id: r for r in got}
    for i, text, _, _ in rows[:30]:
        assert texts[i].n_dropped == 1
        assert texts[i].text == "\n".join(line for line in text.split("\n") if not line.startswith("user "))
    assert all(texts[100 + i].text == copied and texts[100 + i].n_dropped == 0 for i in range(50))
    assert texts[None].text is None and texts[200].text == "" and texts[201].n_dropped == 0


def test_several_word_fields_and_an_early_name_form_one_template(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        notice = f"Posted by {prose(rng, 1)} in {prose(rng, 1)}"
        record = f"the server {prose(rng, 1)} was started by {prose(rng, 1)} at {i}:15"
        rows.append((i, f"{prose(rng, 35)}\n{notice}\n{record}", "x", "y"))
    for row in drop_templates(spark.createDataFrame(rows, SCHEMA)).collect():
        assert row.n_dropped == 2 and row.text == rows[row.doc_id][1].split("\n")[0]


def reached(line: str) -> set[tuple]:
    """The templates of a line: all its tokens but those with digits and those of two quarters of what follows the first two."""
    tokens = ["<*>" if re.search("[0-9]", token) else token for token in line.split()]
    if len(tokens) > 30:
        return {tuple(tokens)}
    body = max(len(tokens) - 2, 0)
    quarters = [range(2 + body * k // 4, 2 + body * (k + 1) // 4) for k in range(4)]
    free = [{*one, *two} for one, two in combinations(quarters, 2)]
    return {(*sorted(hidden), *["" if i in hidden else token for i, token in enumerate(tokens)]) for hidden in free} if tokens else set()


def test_dropped_lines_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["to", "be", "or", "not", "x1", "7"]
    texts = ["\n".join(" ".join(rng.choices(words, k=rng.randint(0, 7))) for _ in range(6)) for _ in range(80)]
    texts += [" ".join(rng.choices(words[4:], k=40)) + "\nlast" for _ in range(30)] + texts[:40]
    users = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            for template in reached(line):
                users[template].add(text)
    want = {}
    for i, text in enumerate(texts):
        want[i] = "\n".join(line for line in text.split("\n") if all(len(users[template]) < 20 for template in reached(line)))
    got = drop_templates(spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)).collect()
    assert {row.doc_id: row.text for row in got} == want and len(got) == len(texts)


def test_empty_table(spark):
    assert drop_templates(spark.createDataFrame([], SCHEMA)).count() == 0
