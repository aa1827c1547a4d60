"""Exact removal of repeated passages.

Every window of a fixed number of words gets a Rabin-Karp hash. Documents lie
in chunks by id. A chunk sends each of its distinct hashes once, so that no
passage is hot however often it occurs; the hashes meet in buckets, which tell
each chunk what earlier chunks hold already. A chunk sends rows only to the
buckets of its own hashes, so rows never outnumber windows, however many
chunks there are. Overlapping repeated windows merge into maximal intervals,
whose words go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.text import equal_runs, read_table

WINDOW = 20
CHUNK_CHARS = 8_000_000
BASE = 0x9E3779B97F4A7C15


def _window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Polynomial hashes modulo 2**64 of all windows, built from windows of powers of two."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    part = pd.util.hash_array(np.array(words, object), categorize=False)
    whole, size, covered = None, 1, 0
    while True:
        if window & size:
            whole = part if whole is None else whole[: len(part) - covered] * np.uint64(pow(BASE, size, 1 << 64)) + part[covered:]
            covered += size
        if covered == window:
            return whole[: len(words) - window + 1]
        part = part[: len(part) - size] * np.uint64(pow(BASE, size, 1 << 64)) + part[size:]
        size *= 2


def _read(rows: pd.DataFrame, window: int) -> tuple[pd.DataFrame, list[list[bytes]], np.ndarray, np.ndarray]:
    """A chunk in order of ids: its rows, their words, all window hashes, and how many each row has."""
    rows = rows.sort_values(["doc_id", "text"], na_position="first", kind="stable").reset_index(drop=True)
    words = [text.encode().split() if isinstance(text, str) else [] for text in rows["text"]]
    hashes = [_window_hashes(own, window) for own in words]
    return rows, words, np.concatenate([np.zeros(0, np.uint64), *hashes]), np.array([len(own) for own in hashes])


def _cuts(documents: DataFrame, chunk_chars: int) -> list[int]:
    """Ids that part the documents into chunks of about ``chunk_chars`` characters."""
    size = documents.agg(F.sum(F.length("text")).alias("chars")).first()["chars"] or 0
    chunks = int(size // chunk_chars) + 1
    shares = [i / chunks for i in range(1, chunks)]
    found = documents.agg(F.percentile_approx("doc_id", shares, 100 * chunks).alias("cuts")).first()["cuts"] if shares else []
    return sorted(set(found or []))


def _chunk(cuts: list[int]) -> Column:
    """Number of cuts at or below the id, found in two steps, so that many cuts stay cheap."""
    if not cuts:
        return F.lit(0)
    step = int(len(cuts) ** 0.5) + 1
    doc_id = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    coarse = F.size(F.filter(F.array(*map(F.lit, cuts[::step])), lambda cut: cut <= doc_id))
    groups = F.array(*[F.array(*map(F.lit, cuts[i : i + step])) for i in range(0, len(cuts), step)])
    fine = F.size(F.filter(F.get(groups, coarse - 1), lambda cut: cut <= doc_id))
    return F.when(coarse == 0, 0).otherwise((coarse - 1) * step + fine)


def remove_repeats(documents: DataFrame, window: int = WINDOW, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Take out every word inside a window of words that also starts earlier.

    Earlier means a smaller doc_id, or the same document further up. Returns
    one row per row of ``documents`` (doc_id, text): doc_id, ``n_words``,
    ``removed`` (intervals of word positions, end exclusive) and ``text``,
    the kept words joined by spaces. NULL and empty texts have no words; NULL
    ids come first; rows that share an id are ordered by text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = _cuts(texts, chunk_chars)
    buckets = len(cuts) + 1
    chunks = texts.select(_chunk(cuts).cast("int").alias("chunk"), "doc_id", "text")

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.unique(_read(rows, window)[2])
        bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        sent = [(number, key[0], hashes[a:b].tobytes()) for number, a, b in equal_runs(bucket)]
        return pd.DataFrame(sent, columns=["bucket", "chunk", "hashes"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        parts = [np.frombuffer(part, np.uint64) for part in rows["hashes"]]
        owner = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
        told = np.sort(again)
        ends = np.searchsorted(owner[told], np.arange(len(parts) + 1))
        back = [(chunk, hashes[told[a:b]].tobytes()) for chunk, a, b in zip(rows["chunk"], ends, ends[1:]) if b > a]
        return pd.DataFrame(back, columns=["chunk", "hashes"])

    def cut(rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        rows, words, hashes, sizes = _read(rows, window)
        repeated = np.ones(len(hashes), bool)
        repeated[np.unique(hashes, return_index=True)[1]] = False
        if len(earlier):
            known = np.sort(np.concatenate([np.frombuffer(part, np.uint64) for part in earlier["hashes"]]))
            repeated |= known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        out = []
        for doc_id, own, flags in zip(rows["doc_id"], words, np.split(repeated, np.cumsum(sizes)[:-1])):
            spans = []
            if flags.any():
                change = np.zeros(len(own) + 1, np.int64)
                starts = np.flatnonzero(flags)
                change[starts] += 1
                change[starts + window] -= 1
                gone = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
                spans = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
            kept, at = [], 0
            for start, end in spans:
                kept += own[at:start]
                at = end
            out.append((doc_id, len(own), [{"start": a, "end": b} for a, b in spans], b" ".join(kept + own[at:]).decode()))
        result = pd.DataFrame(out, columns=["doc_id", "n_words", "removed", "text"])
        return result.astype({"doc_id": rows["doc_id"].dtype})

    sent = chunks.groupBy("chunk").applyInPandas(send, "bucket int, chunk int, hashes binary")
    earlier = sent.groupBy("bucket").applyInPandas(meet, "chunk int, hashes binary")
    return (
        chunks.groupBy("chunk")
        .cogroup(earlier.groupBy("chunk"))
        .applyInPandas(cut, "doc_id long, n_words long, removed array<struct<start:long,end:long>>, text string")
    )


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every row of the ``documents`` table once repeated passages are gone, as counts and digest."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256")
    )
