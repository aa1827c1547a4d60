"""Ranked search against a plain Python version, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tuneledger.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: The extra columns have names that the operator uses for its own.
SCHEMA = "doc_id long, text string, score string, vector string, length int"


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def expected(documents: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    held = [(doc_id, Counter(words(text))) for doc_id, text in documents if doc_id is not None and words(text)]
    total = sum(sum(counts.values()) for _, counts in held)
    found = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, counts in held:
            norm = 75 + 25 * sum(counts.values()) * len(held) // total
            score = 0
            for term in words(text):
                holders = sum(term in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * norm))
            if score > 0:
                scores.append((-score, doc_id))
        found |= {(item_id, i, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_ranks_equal_brute_force(spark):
    rng = random.Random(1)
    some = ["The", "the", "éa", "É", "b2", "C-d", "_x_", "日本", "q\x00r", "İ", "zz", "lone"]
    documents = [(i, " ".join(rng.choices(some, k=rng.randint(0, 12)))) for i in range(150)]
    # Copies of one text, more than there are ranks, and odd rows.
    documents += [(1000 - i, "the same text twice") for i in range(30)]
    documents += [(None, "the zz"), (None, None), (2000, None), (2001, ""), (2002, "zz"), (2002, "zz"), (2003, "b2 " * 50_000)]
    items = [(1, "The the zz b2"), (2, "same text"), (3, None), (4, "…"), (5, "nowhere else"), (6, "É é"), (6, "É é"), (None, "lone")]
    rows = spark.createDataFrame([(*row, "x", "y", 1) for row in documents], SCHEMA)
    found = lexical_search.search(rows, spark.createDataFrame(items, "item_id long, text string"), top=7).collect()
    assert {tuple(row) for row in found} == expected(documents, items, 7)
    assert len(found) == len({(row.item_id, row.rank) for row in found})


def test_items_in_several_blocks_give_the_same(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"word{i % 5} common") for i in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"word{i} common") for i in range(5)], "item_id long, text string")
    whole = lexical_search.search(documents, items).collect()
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 1)
    assert sorted(lexical_search.search(documents, items).collect()) == sorted(whole) and len(whole) == 100


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(documents, items).count() == 0
    assert lexical_search.search(items.toDF("doc_id", "text"), documents.toDF("item_id", "text")).count() == 0
