"""Quality statistics against a plain Python version, and the line-frequency verdict on planted hosts."""

from __future__ import annotations

import random
import re

import pytest

from tuneledger.llm.quality import judge, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_words string"


def expected(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            for start in starts:
                repeated.update(range(start, start + 8))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["ab", "cde", "f", "gh#", "ïj", "k l", "😀m"]) + str(rng.random())[2:5] for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    menu = "home about contact the whole shop menu"
    out = [(None, None, None, "x"), (1, "", "a", "x"), (1, "", "a", "x"), (2, " \t\n\x0b\x0c\r ", "a", None)]
    out += [(3, "one two three\n" * 40, "a", "x"), (4, "a b a b a b a b a b " * 9 + prose(rng, 200), None, "x")]
    out += [(5, prose(rng, 30_000), "a", "x"), (6, "  lead\x0bing " + prose(rng, 30) + "\n\n", "a", "x")]
    # A menu on 30 unrelated pages, a page that is nearly all menu, and 40 copies of one page.
    out += [(100 + i, menu + "\n" + prose(rng, 60), "shop", "x") for i in range(30)]
    out += [(200, "\n".join([menu] * 1 + ["home about contact the whole shop menu  "] * 3 + ["buy"]), "shop", "x")]
    copied = "\n".join(prose(rng, 25) for _ in range(4))
    out += [(300 + i, copied, "shop", "x") for i in range(40)]
    # Lines of characters that only some count as white space.
    out += [(400, "\x85\n\x85\n\u2028\n\u2028\n\u2029\n\u2029\n", "a", "x")]
    return out


def test_statistics_match_plain_python(spark, rows):
    got = judge(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    want = sorted(((doc_id, *expected(text)) for doc_id, text, _, _ in rows), key=repr)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted((tuple(r[n] for n in names) for r in got), key=repr) == want


def test_furniture_goes_and_copies_stay(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    verdict = {r.doc_id: r for r in judge(documents, max_repeat_percent=100).collect()}
    assert all(verdict[100 + i].kept and verdict[100 + i].left_percent < 100 for i in range(30))
    assert not verdict[200].base_failed and not verdict[200].kept
    assert all(verdict[300 + i].kept for i in range(40))
    kept = keep_good(documents)
    assert kept.columns == documents.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert 200 not in texts and 300 in texts and "menu" not in texts[100]


def test_short_pages_do_not_hide_a_shared_line(spark):
    rng = random.Random(3)
    menu = "home about contact the whole shop menu"
    rows = [(i, f"{menu}\n{prose(rng, 25)}.", "shop", "x") for i in range(30)]
    texts = {r.doc_id: r.text for r in keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(texts) == 30 and not any("menu" in text for text in texts.values())


def test_a_copied_page_does_not_hide_a_shared_line(spark):
    rng = random.Random(4)
    menu = "home about contact the whole shop menu"
    rows = [(i, f"{menu}\n{prose(rng, 60)}", "shop", "x") for i in range(30)]
    copied = prose(rng, 60)
    rows += [(100 + i, f"{menu}\n{copied}", "shop", "x") for i in range(200)]
    texts = {r.doc_id: r.text for r in keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(texts) == 230 and not any("menu" in text for text in texts.values())


@pytest.mark.parametrize("own_words", [6, 12, 25, 60])
def test_pages_that_are_mostly_menu_are_judged_like_others(spark, own_words):
    rng = random.Random(5)
    menu = prose(rng, 60)
    rows = [(i, f"{menu}\n{prose(rng, own_words)}", "shop", "x") for i in range(200)]
    got = judge(spark.createDataFrame(rows, SCHEMA)).collect()
    for row, (_, text, _, _) in zip(sorted(got), rows):
        lengths = [len(line) for line in text.split("\n")]
        assert row.left_percent == pytest.approx(100 * lengths[1] / sum(lengths))
        assert len(row.removed) == 1 and row.kept == (row.left_percent >= 20)


def test_verdicts_equal_brute_force(spark):
    rng = random.Random(6)
    lines = [prose(rng, 8) for _ in range(12)]
    rows = []
    for i in range(300):
        shared = rng.choices(lines, weights=range(1, 13), k=rng.randint(0, 3))
        rows.append((i, "\n".join([*shared, *[prose(rng, 9) for _ in range(rng.randint(0, 3))]]), rng.choice(["a", "b", None]), "x"))
    rows += rows[:100]
    used = {}
    for _, text, host, _ in set(rows):
        for line in {line.lower().strip() for line in text.split("\n") if line}:
            used.setdefault((host, line), set()).add(text)
    want = []
    for doc_id, text, host, _ in rows:
        sizes = [(len(line), len(used[host, line.lower().strip()]) < 15) for line in text.split("\n") if line]
        left = sum(size for size, own in sizes if own)
        want.append((doc_id, not expected(text)[-1] and 100 * left >= 20 * sum(size for size, _ in sizes)))
    got = judge(spark.createDataFrame(rows, SCHEMA), max_line_documents=15).collect()
    assert sorted((row.doc_id, row.kept) for row in got) == sorted(want)


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0
