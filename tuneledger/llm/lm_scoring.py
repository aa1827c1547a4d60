"""Cross-entropy difference between a target and a background language model.

Both are interpolated bigram models over one shared vocabulary, counted over
all documents and brought to the same number of tokens. A document scores the
mean loss of its tokens under the background model minus that under the target
model: the higher, the more it reads like the target. A document's own words
are taken out of the counts that judge it.

The models grow with the corpus, so no worker holds them whole. Documents lie
in chunks of bounded size. Each chunk sends its distinct n-grams with their
counts to buckets, which add them up and tell each chunk the totals of the
n-grams it shares with others. It sends rows only to the buckets of its own
n-grams, so rows never outnumber n-grams, however many chunks there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.text import equal_runs, read_table

CHUNK_CHARS = 5_000_000
PAIR_WEIGHT = 0.6
SMOOTHING = 0.1
#: Tokens' worth of probability that both models keep for words they have not seen.
UNSEEN = 10_000
#: N-grams are known by hashes of so many bits, counted from 1; number 0 stands for "any word".
KEY_BITS = 47


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, so that the zeros of small ones compress well in a shuffle."""
    return np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _packed_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ascending keys as gaps, then their target and overall counts."""
    return _pack(np.diff(keys, prepend=0)), _pack(counts[0]), _pack(counts[1])


def _unpacked_counts(rows: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """The keys of each row, and the counts of all rows side by side."""
    keys = [np.cumsum(_unpack(gaps)) for gaps in rows["gaps"]]
    return keys, np.array([np.concatenate([_unpack(part) for part in rows[column]]) for column in ("target", "overall")])


def _hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False)


class _Chunk:
    """The n-grams of a chunk: ``keys``, their ``counts`` (target, overall), and the ``places`` of every word and pair in them."""

    def __init__(self, rows: pd.DataFrame, targets: pd.Series) -> None:
        # Text by text, so that a chunk's words are never held all at once.
        words = [_hashes(text.lower().split() if isinstance(text, str) else []) for text in rows["text"]]
        self.sizes = np.array([len(own) for own in words], np.int64)
        self.document = np.repeat(np.arange(len(words)), self.sizes)
        self.first = np.diff(self.document, prepend=-1) > 0
        self.in_target = (rows["doc_id"].isin(targets.dropna()) & rows["doc_id"].notna()).to_numpy(bool)[self.document]
        hashes = np.concatenate(words)
        before = np.where(self.first, np.uint64(0), np.roll(hashes, 1))
        pairs = before * np.uint64(0x9E3779B97F4A7C15) + hashes * np.uint64(0xC2B2AE3D27D4EB4F)
        found = (np.concatenate([hashes, pairs]) >> np.uint64(64 - KEY_BITS)).astype(np.int64) + 1
        keys, places = np.unique(found, return_inverse=True)
        self.keys = np.append(0, keys)
        self.places = places.reshape(2, -1) + 1
        self.counts = np.array(
            [np.bincount(self.places[:, kept].ravel(), minlength=len(self.keys)) for kept in (self.in_target, slice(None))]
        )
        self.counts[:, 0] = self.in_target.sum(), len(hashes)

    def scores(self, totals: np.ndarray) -> np.ndarray:
        """Mean loss difference of each document under the ``totals`` of the chunk's keys."""
        if not totals[0, 0]:
            return np.zeros(len(self.sizes))
        _, group, number = np.unique(self.document * len(self.keys) + self.places, return_inverse=True, return_counts=True)
        own = number[group].reshape(self.places.shape)
        losses = []
        for model, held in zip(totals, (self.in_target, True)):
            # Both models count as if they had the target's number of tokens.
            scale = totals[0, 0] / np.maximum(model[0] - held * self.sizes[self.document], 1)
            word, pair = (model[self.places] - held * own) * scale
            follows = np.where(self.first, 0, pair / (np.roll(word, 1) + 1))
            alone = (word + SMOOTHING) / (totals[0, 0] + UNSEEN)
            losses.append(-np.log(PAIR_WEIGHT * np.minimum(follows, 1) + (1 - PAIR_WEIGHT) * alone))
        return np.bincount(self.document, losses[1] - losses[0], len(self.sizes)) / np.maximum(self.sizes, 1)


def score(documents: DataFrame, targets: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id, ``n_words`` and ``score`` per row of ``documents`` (doc_id, text); ``targets`` (doc_id) names the target documents.

    Texts without words score 0, as does everything if there is no target
    document. Rows without an id are background. Rows that share an id are
    scored each for itself.
    """
    chars = documents.agg(F.sum(F.length("text")).alias("chars")).first()["chars"] or 0
    chunks = int(chars // chunk_chars) + 1
    doc_id = F.col("doc_id").cast("long")
    chunk = F.pmod(F.xxhash64(doc_id), F.lit(chunks)).cast("int")
    spread = F.when(doc_id.isNull(), F.pmod(F.xxhash64("text"), F.lit(chunks)).cast("int")).otherwise(chunk)
    texts = documents.select(spread.alias("chunk"), doc_id.alias("doc_id"), "text").groupBy("chunk")
    wanted = targets.where("doc_id IS NOT NULL").select(chunk.alias("chunk"), doc_id.alias("doc_id")).distinct()

    def send(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        sent = []
        if len(rows):
            own = _Chunk(rows, wanted["doc_id"])
            buckets = (np.maximum(own.keys - 1, 0) >> (KEY_BITS - 32)) * chunks >> 32
            for bucket, a, b in equal_runs(buckets):
                sent.append((bucket, rows["chunk"].iloc[0], *_packed_counts(own.keys[a:b], own.counts[:, a:b])))
        return pd.DataFrame(sent, columns=["bucket", "chunk", "gaps", "target", "overall"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        parts, counts = _unpacked_counts(rows)
        keys, place, holders = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        totals = np.array([np.bincount(place, each, len(keys)) for each in counts])
        told = []
        for chunk, own in zip(rows["chunk"], np.split(place, np.cumsum([len(part) for part in parts])[:-1])):
            shared = own[holders[own] > 1]
            if len(shared):
                told.append((chunk, None, *_packed_counts(keys[shared], totals[:, shared])))
        return pd.DataFrame(told, columns=["chunk", "doc_id", "gaps", "target", "overall"])

    def judge(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"doc_id": [], "n_words": [], "score": []})
        own = _Chunk(rows, told["doc_id"])
        totals = own.counts.astype(np.float64)
        told = told[told["gaps"].notna()]
        if len(told):
            keys, counts = _unpacked_counts(told)
            totals[:, np.searchsorted(own.keys, np.concatenate(keys))] = counts
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_words": own.sizes, "score": own.scores(totals)})

    counts = "gaps binary, target binary, overall binary"
    sent = texts.cogroup(wanted.groupBy("chunk")).applyInPandas(send, f"bucket int, chunk int, {counts}")
    totals = sent.groupBy("bucket").applyInPandas(add_up, f"chunk int, doc_id long, {counts}")
    told = totals.unionByName(wanted, allowMissingColumns=True)
    return texts.cogroup(told.groupBy("chunk")).applyInPandas(judge, "doc_id long, n_words long, score double")


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """How much every row of ``documents`` reads like the documents that ``labels`` call good."""
    return score(read_table(spark, source, "documents"), read_table(spark, source, "labels").where("quality = 1"))
