"""Text operators against brute force, the tokenizers library, planted cases and held-out labels, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tuneledger.llm import bpe, decontaminate, licenses, lm_scoring, near_duplicates, substrings, token_counts, toxicity
from tuneledger.llm.license_texts import LICENSES, full_texts

#: The extra columns have names that operators use for their own.
SCHEMA = "doc_id long, text string, node string, score string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, text, "x", "y") for i, text in texts], SCHEMA)


ODD = [(None, None), (None, "a"), (900, ""), (900, ""), (901, " \n\t "), (902, "one <|endoftext|> 'll  two\x1f é 日本 😀"), (902, "other")]


def test_bpe_equals_the_tokenizers_library(spark):
    rng = random.Random(5)
    texts = [*ODD, (1, prose(rng, 40_000)), (2, "".join(rng.choices(" \n'sté1%", k=5000)))]
    library = Tokenizer.from_file(bpe.tokenizer_file())
    rows = bpe.encode_documents(table(spark, texts), bpe.tokenizer_file()).collect()
    assert len(rows) == len(texts)
    coder = bpe.load(bpe.tokenizer_file())
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == want
        assert coder.decode(np.array(want, np.int64)) == library.decode(want, skip_special_tokens=False)


def test_token_totals_equal_direct_sums(spark):
    rng = random.Random(6)
    lengths = [rng.randint(0, 5000) for _ in range(300)] + [7] * 40 + [0, 0, None]
    rows = token_counts.length_totals(spark.createDataFrame([(n,) for n in lengths], "n_tokens int")).collect()
    known = [n or 0 for n in lengths]
    assert sorted(r.n_tokens for r in rows) == sorted(set(known))
    for r in rows:
        assert (r.documents, r.longer) == (known.count(r.n_tokens), sum(n > r.n_tokens for n in known))
        assert r.tokens_within == sum(n for n in known if n <= r.n_tokens)
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in known)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(7)
    shared = [prose(rng, n) for n in (19, 20, 21, 60)]
    texts = [(i, " ".join([prose(rng, 15), rng.choice(shared), prose(rng, 5), rng.choice(shared)])) for i in range(60)]
    texts += [(70, "x " * 100), (71, shared[3]), (71, shared[3]), *ODD]
    seen, want = set(), []
    for doc_id, text in sorted(texts, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "")):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            key = tuple(words[i : i + 20])
            if key in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(key)
        want.append((doc_id, len(words), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    # Small chunks, so that passages repeat within and across them.
    got = substrings.remove_repeats(table(spark, texts), chunk_chars=1500).collect()
    assert sorted(((r.doc_id, r.n_words, r.text) for r in got), key=repr) == sorted(want, key=repr)


def test_near_duplicates_meet_and_others_stay_apart(spark):
    rng = random.Random(8)
    texts = [*ODD, (1, prose(rng, 30_000))]
    for group in range(6):
        words = prose(rng, 300).split()
        for copy in range(12):
            edited = list(words)
            edited[rng.randrange(300)] = f"edit{copy}"
            texts.append((100 * (group + 1) + copy, " ".join(edited)))
    notice = prose(rng, 60)
    texts += [(1000 + i, notice + " " + prose(rng, 80)) for i in range(40)]
    documents = table(spark, texts)
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(documents).collect()}
    for group in range(6):
        assert {found[100 * (group + 1) + copy] for copy in range(12)} == {100 * (group + 1)}
    assert all(found[1000 + i] == 1000 + i for i in range(40)) and found[1] == 1
    kept = near_duplicates.keep_one(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(100) == 1 and 101 not in ids and ids.count(1) == 1


def test_unrelated_texts_without_own_ids_all_stay(spark):
    rng = random.Random(13)
    texts = [(doc_id, prose(rng, 50)) for doc_id in [None] * 5 + [7] * 5 + [8]]
    documents = table(spark, [*texts, texts[0], (9, texts[1][1])])
    found = near_duplicates.classes(documents).collect()
    assert len(found) == 13 and len({r.class_id for r in found}) == 11
    assert len({(r.class_id, bytes(r.node)) for r in found}) == 11
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one(documents).collect()]
    assert sorted(kept, key=repr) == sorted([texts[0], (9, texts[1][1]), *texts[2:]], key=repr)


def test_classes_hold_the_links_of_all_pairs(spark):
    rng = random.Random(17)
    texts = []
    for _ in range(12):
        words = prose(rng, rng.randint(40, 250)).split()
        for _ in range(10):
            edited = [word if rng.random() > 0.012 else "edit" for word in words]
            cut = rng.randint(0, len(words) // 12)
            texts.append((len(texts), " ".join(edited[cut:])))
    shingles = [near_duplicates.labelled_shingles(text) for _, text in texts]
    links = [
        (i, j)
        for i in range(len(texts))
        for j in range(i)
        if near_duplicates.aligned_similarity(shingles[i], shingles[j]) >= near_duplicates.SIMILARITY
    ]
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(table(spark, texts)).collect()}
    assert len(links) > 200 and sum(found[i] == found[j] for i, j in links) >= 0.9 * len(links)
    assert all(i // 10 == found[i] // 10 for i in found)


def test_every_link_of_all_pairs_is_kept(spark):
    rng = random.Random(19)
    # Made up for the test: texts near the threshold, so that many are similar to a few others only.
    texts = [(0, ""), (1, " \n\t "), (2, "one two"), (3, "One  two"), (4, "one three")]
    for _ in range(25):
        words = prose(rng, rng.choice([7, 12, 30, 60, 150, 400])).split()
        for _ in range(12):
            words = [word if rng.random() > 0.012 else prose(rng, 1) for word in words]
            cut = rng.randint(0, len(words) // 10)
            texts.append((len(texts), " ".join(words[cut:] + (words[:cut] if rng.random() < 0.3 else []))))
    notice = prose(rng, 50)
    texts += [(len(texts) + i, f"{notice} {prose(rng, rng.randint(5, 12))}") for i in range(60)]
    shingles = [near_duplicates.labelled_shingles(text) for _, text in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_duplicates.aligned_similarity(shingles[i], shingles[j]) >= near_duplicates.SIMILARITY:
                low, high = sorted((want[i], want[j]))
                want = [low if number == high else number for number in want]
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(table(spark, texts)).collect()}
    assert found == dict(enumerate(want))


def test_texts_with_a_long_common_passage_are_not_paired(spark):
    rng = random.Random(20)
    passage = prose(rng, 1000)
    # Any two of them have 0.75 of their shingles in common, too few for a link.
    documents = table(spark, [(i, f"{prose(rng, 170)} {passage}") for i in range(200)])
    keyed = documents.selectExpr("unhex(md5(text)) as node", "text").selectExpr("*", "xxhash64(node) as code")
    found = near_duplicates._shared_shingles(keyed, near_duplicates._common_shingles(keyed))
    shared, marks = found.where("bits is null"), found.where("bits is not null")
    no_roots = spark.createDataFrame([], "node binary, root binary")
    assert near_duplicates._pairs_between(shared.drop("bits", "brief"), no_roots, marks).count() < 200
    assert len({r.class_id for r in near_duplicates.classes(documents).collect()}) == 200


def test_one_text_without_words_is_kept(spark):
    documents = table(spark, [(1, " \n\t "), (2, ""), (3, None), (4, "some words")])
    assert sorted(r.doc_id for r in near_duplicates.keep_one(documents).collect()) == [1, 4]


def test_many_copies_without_ids_stay_cheap(spark):
    rng = random.Random(18)
    words = prose(rng, 200).split()
    near = " ".join([*words[:-1], "other"])
    texts = [(None, " ".join(words))] * 5000 + [(None, near)] * 5000
    documents = table(spark, texts)
    assert len({r.class_id for r in near_duplicates.classes(documents).collect()}) == 1
    assert near_duplicates.keep_one(documents).count() == 1


def test_leaks_are_found_with_other_values(spark):
    rng = random.Random(9)
    question = "a train leaves the old station at {} and travels {} km to meet {} who waited {} hours for it in the rain"
    items = [(1, question.format(8, 120, "Anna", 3)), (2, prose(rng, 40)), (2, prose(rng, 40)), (3, None), (4, ""), (None, prose(rng, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(1, prose(rng, 50) + " " + items[0][1] + " " + prose(rng, 50)), (2, question.format(9, 250, "Peter", 5)), (3, prose(rng, 500)), *ODD]
    documents = table(spark, texts)
    found = {(r.doc_id, r.item_id): r.reworded for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(1, 1): False, (2, 1): True}
    left = decontaminate.drop_leaks(documents, benchmark)
    assert left.columns == documents.columns and left.count() == len(texts) - 2


def test_each_occurrence_of_an_item_is_judged_alone(spark):
    rng = random.Random(14)
    dated = "the first bridge over the river was built in the year of 1990 by two brothers"
    asked = "a baker sells {} loaves in the morning and {} loaves after noon so how many loaves are sold"
    items = [(1, dated), (2, "2 4 8 16 32 64"), (3, asked.format(12, 30)), (4, prose(rng, 20))]
    texts = [
        (1, f"{dated} {prose(rng, 60)} and again in the year of 2004 by two others"),
        (2, f"{prose(rng, 20)} 2 4 8 16 32 64 {prose(rng, 20)}"),
        (3, f"{asked.format(7, 9)} {prose(rng, 30)} {asked.format(8, 11)}"),
        (4, f"{prose(rng, 20)} 3 5 7 9 11 13 {prose(rng, 20)}"),
        (5, dated.replace("river", "very wide river")),
        (6, f"{prose(rng, 20)} {items[3][1]}"),
    ]
    found = decontaminate.find_leaks(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.reworded) for r in found) == [(1, 1, False), (2, 2, False), (3, 3, True), (5, 1, False), (6, 4, False)]


def test_short_items_and_items_that_share_an_id_are_found(spark):
    rng = random.Random(15)
    items = [(None, prose(rng, 20)), (None, prose(rng, 20)), (5, prose(rng, 20)), (5, prose(rng, 20)), (6, "Gesoffen hab 12"), (7, "zzz")]
    texts = [(i, f"{prose(rng, 30)} {text} {prose(rng, 30)}") for i, (_, text) in enumerate(items)] + [(9, "gesoffen hab 13"), (10, "zzzz")]
    found = decontaminate.find_leaks(table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, None), (1, None), (2, 5), (3, 5), (4, 6), (5, 7)]


def test_a_text_of_very_many_numbers_stays_cheap(spark):
    rng = random.Random(16)
    question = "a baker sells {} loaves in the morning and {} loaves after noon so how many loaves are sold"
    text = " ".join(str(rng.randint(0, 999)) for _ in range(100_000))
    documents = table(spark, [(1, f"{text} {question.format(7, 9)} {text}"), (2, text)])
    items = spark.createDataFrame([(1, question.format(12, 30)), (2, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    found = decontaminate.find_leaks(documents, items).collect()
    assert [(r.doc_id, r.item_id, r.reworded) for r in found] == [(1, 1, True)]


def test_licences_are_found_in_other_spelling(spark):
    mit = LICENSES[0][2]
    texts = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ,")), (2, "Some text.\nreleased under the MIT licence\nMore."), (3, "MIT"), *ODD]
    found = {(r.doc_id, r.license, r.found_in) for r in licenses.scan(table(spark, texts)).collect()}
    assert found == {(1, "MIT", "document"), (2, "MIT", "line")}


def test_full_and_embedded_licences_are_found(spark):
    mit = LICENSES[0][2]
    full = {name: text + appendix for name, _, text, appendix in full_texts()}
    bsd = full["BSD-3-Clause"].replace("the copyright holder nor", "Somebody Ltd nor").replace("1. ", "* ")
    texts = [
        (1, "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit),
        (2, "/*\n * " + mit.replace("\n", "\n * ") + "\n */\n\nint main() { return 0; }"),
        (3, "Notes first.\n\n" + bsd),
        (4, "A page on a single line. " + " ".join(mit.split()) + " More of the page. " + " ".join(full["Unlicense"].split())),
        (5, "Cut off: " + mit[: len(mit) // 2]),
        (6, "Notes first.\nLicensed under the Apache License, Version 2.0."),
        *[(10 + i, text) for i, text in enumerate(full.values())],
    ]
    places = {(r.doc_id, r.license, r.found_in) for r in licenses.scan(table(spark, texts)).collect()}
    assert {row for row in places if row[0] in (4, 5, 6)} == {
        (4, "MIT", "paragraphs"),
        (4, "Unlicense", "paragraphs"),
        (6, "Apache-2.0", "line"),
    }
    found = {row[:2] for row in places}
    assert {(1, "MIT"), (2, "MIT"), (3, "BSD-3-Clause"), *[(10 + i, name) for i, name in enumerate(full)]} <= found
    assert not [pair for pair in found if pair[1].endswith("-or-later")]


def test_toxicity_learns_the_marking_words(spark):
    rng = random.Random(10)
    texts = [(i, prose(rng, 60) + (" nasty brute words " if i % 4 == 0 else " ") + prose(rng, 60)) for i in range(600)]
    documents = table(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in toxicity.score(documents, *toxicity.train(documents, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600))
    assert all(0 <= score <= 1 for score in scores.values())


def test_scores_prefer_the_target_language(spark):
    rng = random.Random(11)
    styles = [[prose(rng, 1) for _ in range(200)] for _ in range(2)]
    texts = [(i, " ".join(rng.choices(styles[i % 2], k=100))) for i in range(300)] + [*ODD, (5, None), (7, "twice")]
    documents = table(spark, texts)
    targets = spark.createDataFrame([(i,) for i in [*range(0, 200, 2), 0, 900, None, 12345]], "doc_id long")
    rows = lm_scoring.score(documents, targets).collect()
    assert sorted(r.doc_id or -1 for r in rows) == sorted(i or -1 for i, _ in texts)
    scores = {r.doc_id: r.score for r in rows if r.n_words == 100}
    assert min(scores[i] for i in range(200, 300, 2)) > max(scores[i] for i in range(201, 300, 2))
    assert all(r.score == 0 for r in rows if not r.n_words)
    # Counts that meet across many chunks judge as those of a single chunk do.
    split = lm_scoring.score(documents, targets, chunk_chars=5000).collect()
    order = lambda r: (r.doc_id or -1, r.n_words, r.score)
    for one, other in zip(sorted(rows, key=order), sorted(split, key=order)):
        assert (one.doc_id, one.n_words) == (other.doc_id, other.n_words) and abs(one.score - other.score) < 1e-9
    assert {r.score for r in lm_scoring.score(documents, targets.limit(0)).collect()} == {0.0}


def test_scores_equal_direct_counts(spark):
    rng = random.Random(12)
    texts = [(i, " ".join(rng.choices("abcdefghij", k=rng.randint(1, 30)))) for i in range(40)]
    chosen = set(range(0, 40, 3))
    bigrams = lambda words: list(zip(words, words[1:]))
    found = lm_scoring.score(table(spark, texts), spark.createDataFrame([(i,) for i in chosen], "doc_id long"), chunk_chars=100)
    scores = {r.doc_id: r.score for r in found.collect()}
    size = sum(len(text.split()) for i, text in texts if i in chosen)
    for doc_id, text in texts:
        losses = []
        for members in (chosen, range(40)):
            rest = [other.split() for i, other in texts if i in members and i != doc_id]
            scale = size / sum(map(len, rest))
            single = Counter(word for words in rest for word in words)
            double = Counter(pair for words in rest for pair in bigrams(words))
            loss = 0
            for before, word in zip([None, *text.split()], text.split()):
                follows = double[before, word] * scale / (single[before] * scale + 1)
                alone = (single[word] * scale + lm_scoring.SMOOTHING) / (size + lm_scoring.UNSEEN)
                loss -= np.log(lm_scoring.PAIR_WEIGHT * min(follows, 1) + (1 - lm_scoring.PAIR_WEIGHT) * alone)
            losses.append(loss / len(text.split()))
        assert abs(scores[doc_id] - (losses[1] - losses[0])) < 1e-9


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert substrings.remove_repeats(empty).count() == 0
    assert near_duplicates.classes(empty).count() == 0
    assert decontaminate.find_leaks(empty, benchmark).count() == 0
    assert licenses.scan(empty).count() == 0
    assert bpe.encode_documents(empty, bpe.tokenizer_file()).count() == 0
    assert lm_scoring.score(empty, empty).count() == 0
    assert toxicity.score(empty, *toxicity.train(empty, spark.createDataFrame([], "doc_id long, label int"))).count() == 0
