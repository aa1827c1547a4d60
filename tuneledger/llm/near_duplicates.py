"""Near-duplicate documents by an exact similarity join over word 5-grams.

Word 5-grams are labelled with their occurrence number and put in one order for
all texts, common ones last. Texts with at least 0.8 of them in common share one
among the first fifth of each, so a join over these finds every link.

Large groups of copies are not compared all with all: first each text is
compared with the most central texts of its length for every 5-gram it shares,
then only texts that are still in different classes are compared with each
other, and only where their first common 5-gram stands early enough in both.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tuneledger.llm.text import read_table
from tuneledger.session import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
#: Shingles are common if this many texts hold them, of one text in SAMPLE_RATE. That decides only their order.
COMMON = 4
SAMPLE_RATE = 16
MAX_COMMON = 1 << 18
TEXTS_AT_ONCE = 200
#: Numbers of 64 bits that hold a text's parities in brief.
BRIEF = 8
#: So many texts are looked up by a broadcast of their codes; more are looked up by a shuffle.
FEW = 1 << 18


def labelled_shingles(text: str) -> np.ndarray:
    """A hash for each 5-gram of words with its occurrence number; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    size = min(SHINGLE, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(shingles)]
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    if not first.all():
        start = np.maximum.accumulate(np.where(first, np.arange(len(ranked)), 0))
        shingles[order] += (np.arange(len(ranked)) - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return shingles


def mixed(shingles: np.ndarray) -> np.ndarray:
    """Each shingle as a random-looking number of 63 bits."""
    out = shingles * np.uint64(0xE7037ED1A0B428DB)
    out ^= out >> np.uint64(32)
    return out * np.uint64(0x8EBC6AF09C88C6E3) >> np.uint64(1)


def ordered(numbers: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The numbers with a top bit that puts those in ``common`` (sorted) behind all others."""
    if not len(common):
        return numbers
    found = common[np.minimum(np.searchsorted(common, numbers), len(common) - 1)] == numbers
    return numbers | found.astype(np.uint64) << np.uint64(63)


def parities(numbers: np.ndarray) -> bytes:
    """One bit for each remainder of the numbers: whether an odd number of them has it."""
    size = max(64 * BRIEF, 1 << (2 * len(numbers)).bit_length())
    counts = np.bincount((numbers & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits(counts & 1).tobytes()


def in_brief(bits: bytes) -> np.ndarray:
    """Parities folded to BRIEF numbers."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.int64).reshape(-1, BRIEF))


def least_difference(one: bytes, two: bytes) -> int:
    """A lower bound, by their parities, for the shingles that only one of two texts has."""
    size = min(len(one), len(two))
    folded = [np.bitwise_xor.reduce(np.frombuffer(bits, np.uint8).reshape(-1, size)) for bits in (one, two)]
    return int(np.bitwise_count(folded[0] ^ folded[1]).sum())


def aligned_similarity(one: np.ndarray, two: np.ndarray) -> float:
    """Share of shingles that an alignment in text order within a band pairs up."""
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    band = (1 - SIMILARITY) * max(len(one), len(two)) + 1
    order = np.argsort(two)
    places = order[np.minimum(np.searchsorted(two, one, sorter=order), len(two) - 1)]
    matched = (two[places] == one) & (np.abs(places - np.arange(len(one))) <= band)
    chain = places[matched]
    length = len(chain)
    if length and not (chain[1:] > chain[:-1]).all():
        tails: list[int] = []
        for place in chain.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        length = len(tails)
    return length / (len(one) + len(two) - length)


def _common_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that many texts hold, by a sample of the texts."""

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.column("text").slice(start, TEXTS_AT_ONCE).to_pylist()
                found = np.concatenate([mixed(labelled_shingles(text)) for text in some])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    sample = texts.where(F.pmod("code", F.lit(SAMPLE_RATE)) == 0).dropDuplicates(["node"]).select("text")
    counts = sample.mapInArrow(numbers, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON)
    most = counts.orderBy(F.col("count").desc(), "shingle").limit(MAX_COMMON).select("shingle").toPandas()
    return np.sort(most["shingle"].to_numpy(np.int64).view(np.uint64))


def _shared_shingles(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """The first shingles of each text that other texts have among theirs too.

    Returns shingle, ``code`` (of the text), ``size`` (the number of its
    shingles), ``place`` (of this one) and ``rank`` (its place in the order of
    all shingles, from 0). One more row for each text has
    its parities in ``bits`` and ``brief``, which are NULL elsewhere.
    """

    def chosen(text: str, code: int) -> tuple[np.ndarray, np.ndarray, list[bytes | None]]:
        numbers = mixed(labelled_shingles(text))
        size = len(numbers)
        if not size:
            # Texts without words are alike: they share the number 0.
            return np.array([0, code]), np.array([[code, 0, 0, 0]] * 2), [None, parities(numbers)]
        ranks = ordered(numbers, common)
        taken = int((1 - SIMILARITY) * size + 1e-6) + 1
        places = np.argpartition(ranks, taken - 1)[:taken]
        places = places[np.argsort(ranks[places])]
        about = np.full((taken + 1, 4), (code, size, 0, 0))
        about[:-1, 2] = places
        about[:-1, 3] = np.arange(taken)
        return np.append(ranks[places].view(np.int64), code), about, [None] * taken + [parities(numbers)]

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE).to_pydict()
                new = {node: (text, code) for node, code, text in zip(some["node"], some["code"], some["text"]) if node not in seen}
                if not new:
                    continue
                seen.update(new)
                numbers, about, bits = zip(*(chosen(*text) for text in new.values()))
                code, size, place, rank = np.concatenate(about).T
                marks = [mark for group in bits for mark in group]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(numbers)),
                        pa.array(code),
                        pa.array(size.astype(np.int32)),
                        pa.array(place.astype(np.int32)),
                        pa.array(rank.astype(np.int32)),
                        pa.array(marks, pa.binary()),
                        pa.array([mark and in_brief(mark) for mark in marks], pa.list_(pa.int64())),
                    ],
                    ["shingle", "code", "size", "place", "rank", "bits", "brief"],
                )

    schema = "shingle long, code long, size int, place int, rank int, bits binary, brief array<long>"
    rows = texts.select("node", "code", "text").mapInArrow(first_shingles, schema)
    group = Window.partitionBy("shingle")
    marked = rows.withColumns({"least": F.min("code").over(group), "most": F.max("code").over(group), "texts": F.count("*").over(group)})
    return marked.where("bits is not null or least != most").drop("least", "most")


def _can_align(one: str, two: str, place: str = "place") -> Column:
    """Whether two texts that are aligned at this shingle have room for enough others before and behind it."""
    before = F.least(f"{one}.{place}", f"{two}.{place}")
    behind = F.least(F.expr(f"{one}.size - {one}.{place}"), F.expr(f"{two}.size - {two}.{place}"))
    return before + behind >= _needed(one, two)


def _can_begin(one: str, two: str) -> Column:
    """Whether enough shingles follow in both texts, in the order of all shingles, if this is the first that they share."""
    return F.least(F.expr(f"{one}.size - {one}.rank"), F.expr(f"{two}.size - {two}.rank")) >= _needed(one, two)


def _needed(one: str, two: str) -> Column:
    """How many shingles two similar texts have in common."""
    return (F.col(f"{one}.size") + F.col(f"{two}.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6


def _central_pairs(shared: DataFrame) -> DataFrame:
    """Each text with the centres, among texts of its length and somewhat longer ones, of every shingle it shares."""
    # The text whose shingles are the most common is the likeliest original of its group.
    weights = shared.groupBy("code").agg(F.sum("texts").alias("weight"))
    # Similar texts are in the same band of lengths or in neighbouring ones.
    band = F.floor(F.log(F.greatest("size", F.lit(1))) / -math.log(SIMILARITY)).cast("int").alias("band")
    weighted = shared.join(weights, "code").select("shingle", band, F.struct("weight", "code", "size", "place", "rank").alias("one"))
    centres = weighted.groupBy("shingle", F.col("band").alias("other")).agg(F.max("one").alias("two"))
    pairs = weighted.join(centres, "shingle").where("other - band in (0, 1) and one.code != two.code")
    pairs = pairs.where(_can_align("one", "two") & _can_begin("one", "two"))
    return pairs.select(F.col("one.code").alias("one"), F.col("two.code").alias("two")).distinct()


def _allowed(one: str, two: str) -> Column:
    """How many shingles may be in only one of two similar texts."""
    return (F.col(one) + F.col(two)) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6


def _pairs_between(shared: DataFrame, roots: DataFrame, marks: DataFrame) -> DataFrame:
    """All texts of different classes that share a shingle, without those that differ too much by their parities in brief."""
    known = roots.select(F.xxhash64("node").alias("code"), F.xxhash64("root").alias("root"))
    about = marks.select("code", "brief").join(known, "code", "left").withColumn("root", F.coalesce("root", "code"))
    # Two texts that share one shingle often share the next one too. Such a run stands for one pair, at its first shingle.
    earlier = Window.partitionBy("code").orderBy("rank")
    placed = shared.join(about, "code").withColumns({"last": F.lag("shingle").over(earlier), "last_place": F.lag("place").over(earlier)})
    group = Window.partitionBy("shingle")
    mixed_groups = placed.withColumns({"least": F.min("root").over(group), "most": F.max("root").over(group)}).where("least != most")
    rows = mixed_groups.select("shingle", "code", "root", "size", "place", "rank", "last", "last_place", "brief")
    differing = sum((F.bit_count(F.col("a.brief")[i].bitwiseXOR(F.col("b.brief")[i])) for i in range(BRIEF)), F.lit(0))
    pairs = rows.alias("a").join(rows.alias("b"), "shingle").where("a.root < b.root").where(_can_align("a", "b") & _can_begin("a", "b"))
    found_before = F.coalesce((F.col("a.last") == F.col("b.last")) & _can_align("a", "b", "last_place"), F.lit(False))
    pairs = pairs.where(~found_before).where(differing <= _allowed("a.size", "b.size"))
    return pairs.select(F.col("a.code").alias("one"), F.col("b.code").alias("two")).distinct()


def _plausible(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs whose parities do not rule out that they are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("allowed", "bits", "other_bits"))
            close = [least_difference(a, b) <= allowed for allowed, a, b in zip(*columns)]
            yield batch.select(["one", "two"]).filter(pa.array(close, pa.bool_()))

    firsts = marks.select(F.col("code").alias("one"), "size", "bits")
    seconds = marks.select(F.col("code").alias("two"), F.col("size").alias("other_size"), F.col("bits").alias("other_bits"))
    both = pairs.join(firsts, "one").join(seconds, "two").select("one", "two", _allowed("size", "other_size").alias("allowed"), "bits", "other_bits")
    return both.mapInArrow(compare, "one long, two long")


def _verified(pairs: DataFrame, keyed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The nodes of the pairs whose texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(8)(labelled_shingles)
        for batch in batches:
            close = [
                aligned_similarity(shingles(a.as_py()), shingles(b.as_py())) >= SIMILARITY
                for a, b in zip(batch.column("text"), batch.column("centre_text"))
            ]
            yield batch.select(["node", "centre"]).filter(pa.array(close, pa.bool_()))

    # Of equal texts one stands for all, so that a hot text is compared once.
    codes = pairs.select(F.col("one").alias("code")).union(pairs.select("two")).distinct()
    needed = codes.join(chosen, "code")
    if codes.count() <= FEW:
        keyed = keyed.join(F.broadcast(codes), "code", "left_semi")
    texts = (
        keyed.join(needed.select("node", F.col("doc_id").alias("chosen")), "node")
        .where(F.col("doc_id").eqNullSafe(F.col("chosen")))
        .select("node", "code", "text")
        # Copies may share an id, or have none.
        .dropDuplicates(["node"])
    )
    firsts = texts.select(F.col("code").alias("one"), "node", "text")
    seconds = texts.select(F.col("code").alias("two"), F.col("node").alias("centre"), F.col("text").alias("centre_text"))
    both = pairs.join(firsts, "one").join(seconds, "two").select("node", "centre", "text", "centre_text")
    return both.mapInArrow(verify, "node binary, centre binary")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that ``links`` (node, centre) connect it with."""
    edges = links.union(links.select("centre", "node")).distinct().toDF("node", "other").checkpoint()
    roots = edges.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("root")).checkpoint()
    while True:
        nearest = (
            edges.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        )
        closer = roots.join(nearest, "node").select("node", "root", F.least("root", "near").alias("near"))
        jump = closer.select(F.col("node").alias("near"), F.col("near").alias("far"))
        moved = (
            closer.join(jump, "near", "left")
            .select("node", F.least("near", "far").alias("new"), "root")
            .select("node", F.col("new").alias("root"), (F.col("new") != F.col("root")).alias("changed"))
            .checkpoint()
        )
        roots = moved.select("node", "root")
        if moved.where("changed").isEmpty():
            return roots


def _rooted(documents: DataFrame) -> DataFrame:
    """doc_id, ``node`` (the digest of the text) and ``root`` (the node that names the class) of every row."""
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    keyed = keyed.withColumn("code", F.xxhash64("node"))
    rows = keyed.select("doc_id", "node", "code").checkpoint()
    chosen = rows.groupBy("node", "code").agg(F.min("doc_id").alias("doc_id"))
    found = _shared_shingles(keyed, _common_shingles(keyed)).checkpoint()
    shared = found.where("bits is null").drop("bits", "brief")
    marks = found.where("bits is not null").select("code", "size", "bits", "brief").dropDuplicates(["code"])
    links = _verified(_plausible(_central_pairs(shared), marks).checkpoint(), keyed, chosen).checkpoint()
    roots = components(links)
    others = _plausible(_pairs_between(shared, roots, marks), marks).checkpoint()
    more = _verified(others, keyed, chosen).checkpoint()
    if not more.isEmpty():
        roots = components(links.union(more))
    return rows.select("doc_id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def classes(documents: DataFrame) -> DataFrame:
    """The class of near-duplicates of every row of ``documents`` (doc_id, text).

    Returns doc_id, ``class_id`` and ``node``, the digest of the text. Two
    texts are linked if at least 0.8 of their word 5-grams align; classes are
    what links connect. Equal texts are one class, as are all texts without
    words, NULL ones too. ``class_id`` is the smallest doc_id of the class. A class without
    ids, or whose smallest id already names another class, has a negative
    number made from its texts instead, so that no two classes share one.
    """
    placed = _rooted(documents)
    own = F.xxhash64("root").bitwiseOR(F.lit(-(1 << 63)))
    ids = placed.groupBy("root").agg(F.min("doc_id").alias("least")).select("root", F.coalesce("least", own).alias("least"))
    named = ids.groupBy("least").agg(F.min("root").alias("named"))
    labels = ids.join(named, "least").select("root", F.when(F.col("root") == F.col("named"), F.col("least")).otherwise(own).alias("class_id"))
    return placed.join(labels, "root").select("doc_id", "class_id", "node")


def keep_one(documents: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest doc_id; columns stay as they are."""
    # One number stands for all missing ids, so that a plain join finds them.
    ident = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("ident")
    kept = _rooted(documents).groupBy("root").agg(F.min(F.struct(ident, "node")).alias("first")).select("first.ident", "first.node")
    rows = documents.select(F.struct("*").alias("document"), ident, F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node"))
    # Whole documents are shuffled once: repeated rows meet where the join has already brought them.
    keys = ["node", "ident"]
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select("document.*")


def document_classes(spark: SparkSession, source: str) -> DataFrame:
    """Near-duplicate class of every row of the ``documents`` table."""
    return classes(read_table(spark, source, "documents")).select("doc_id", "class_id")
