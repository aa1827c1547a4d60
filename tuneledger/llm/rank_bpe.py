"""Byte-level BPE by a rank file, merged through segment trees.

The leaves of a word's tree are its byte positions. A leaf holds the rank of
the pair of tokens that starts there, and the root names the leftmost pair of
the lowest rank. Joining that pair changes three leaves, so each merge costs a
few updates of logarithmic depth. The trees of many short words are worked on
at once, one merge in each per step; long words have a tree of their own.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.bpe import PIECE_CHARS, SAFE_CUT, WORDS
from tuneledger.llm.text import read_table

#: Words of more bytes get a tree of their own.
SHORT = 64
#: Trees worked on at once.
FOREST = 8_000
#: Words that are remembered before the older half is let go.
REMEMBERED = 400_000
#: Texts encoded before their ids are handed on.
ROWS = 500
NO_PAIR = 1 << 40


def tokenizer_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class RankBpe:
    """Encoder and decoder for a file of tokens (base64) and their ranks, which are also their ids."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._bytes = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        self._span = max(self.tokens) + 1
        pairs = sorted(
            (self.ranks[token[:cut]] * self._span + self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        )
        self._pairs, self._joined = np.array([*pairs, (1 << 62, NO_PAIR)], np.int64).T.copy()
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; NO_PAIR where that is no token or a side is missing (below 0)."""
        keys = np.where((left < 0) | (right < 0), -1, left * self._span + right)
        places = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[places] == keys, self._joined[places], NO_PAIR)

    def _merge_forest(self, words: list[bytes], size: int) -> list[bytes]:
        """Ids of words of at most ``size`` bytes, a power of two, one merge in every word per step."""
        lengths = np.array([len(word) for word in words])
        # Two more columns stand for the ends of a word, which hold no token.
        width = size + 2
        tokens = np.full((len(words), width), -1)
        tokens[:, :size][np.arange(size) < lengths[:, None]] = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((len(words), 2 * size), NO_PAIR * size)
        tree[:, size:] = self._pair_ranks(tokens[:, :size], tokens[:, 1 : size + 1]) * size + np.arange(size)
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        after = np.tile(np.append(np.arange(1, size + 1), [size, size]), len(words))
        before = np.tile(np.append([size + 1], np.arange(size + 1)), len(words))
        kept, nodes = tokens.reshape(-1), tree.reshape(-1)

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR * size)
        while len(rows):
            word, root = rows * width, rows * 2 * size
            rank, at = np.divmod(nodes[root + 1], size)
            gone = after[word + at]
            following, previous = after[word + gone], before[word + at]
            kept[word + at], kept[word + gone] = rank, -1
            after[word + at], before[word + following] = following, at
            joined = self._pair_ranks(rank, kept[word + following])
            ahead = self._pair_ranks(kept[word + previous], rank)
            # A word's start has no leaf; the leaf of the vanished token is set in its place.
            previous = np.where(previous < size, previous, gone)
            leaf = np.concatenate([gone, at, previous])
            root = np.tile(root, 3)
            node = leaf + size
            nodes[root + node] = np.concatenate([np.full(len(rows), NO_PAIR), joined, ahead]) * size + leaf
            while node[0] > 1:
                node = node >> 1
                child = root + 2 * node
                nodes[root + node] = np.minimum(nodes[child], nodes[child + 1])
            rows = rows[tree[rows, 1] < NO_PAIR * size]
        left = tokens[:, :size] >= 0
        ids = tokens[:, :size][left].astype("<u4").tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def _merge_one(self, word: bytes) -> bytes:
        """Ids of one word of any length."""
        ranks, tokens = self.ranks, [word[i : i + 1] for i in range(len(word))]
        size = 1 << (len(word) - 1).bit_length()
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        no_pair = NO_PAIR * size
        leaves = [ranks.get(word[i : i + 2], NO_PAIR) * size + i for i in range(len(word) - 1)]
        tree = [no_pair] * size + leaves + [no_pair] * (size - len(leaves))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update(leaf: int, value: int) -> None:
            node = leaf + size
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < no_pair:
            at = tree[1] % size
            gone = after[at]
            following, previous = after[gone], before[at]
            tokens[at] += tokens[gone]
            tokens[gone] = b""
            after[at] = following
            update(gone, no_pair)
            if following < len(word):
                before[following] = at
                update(at, ranks.get(tokens[at] + tokens[following], NO_PAIR) * size + at)
            else:
                update(at, no_pair)
            if previous >= 0:
                update(previous, ranks.get(tokens[previous] + tokens[at], NO_PAIR) * size + previous)
        return np.array([ranks[token] for token in tokens if token], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not remembered, and remember them."""
        if len(self.words) > REMEMBERED:
            self.words, self.older = {}, self.words
        sizes: dict[int, list[tuple[str, bytes]]] = {}
        for word in words - self.words.keys():
            if (ids := self.older.get(word)) is None:
                raw = word.encode()
                if (rank := self.ranks.get(raw)) is not None:
                    ids = rank.to_bytes(4, "little")
                elif len(raw) > SHORT:
                    ids = self._merge_one(raw)
                else:
                    sizes.setdefault(1 << (len(raw) - 1).bit_length(), []).append((word, raw))
                    continue
            self.words[word] = ids
        for size, found in sizes.items():
            for start in range(0, len(found), FOREST):
                part = found[start : start + FOREST]
                self.words.update(zip([word for word, _ in part], self._merge_forest([raw for _, raw in part], size)))

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [[word for piece in _pieces(text) for word in WORDS.findall(piece)] for text in texts]
        self.learn(set().union(*split))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces of bounded length, cut where a word starts whatever stands around it."""
    at = 0
    while at < len(text):
        cut = SAFE_CUT.search(text, at + PIECE_CHARS) if len(text) - at > PIECE_CHARS else None
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


_loaded: dict[str, RankBpe] = {}


def load(path: str) -> RankBpe:
    """One encoder per file and Python worker."""
    if path not in _loaded:
        _loaded[path] = RankBpe(path)
    return _loaded[path]


def _encoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """The batches with ``token_ids`` for their column ``text``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            ids = load(path).encode_all(text.as_py() or "" for text in part.column("text"))
            offsets = pa.array(np.cumsum([0, *map(len, ids)], dtype=np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "token_ids"])


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` with ``token_ids`` (array<int>) for each text; an existing column of that name is replaced.

    NULL and empty texts have no tokens. Every row is kept, repeated or not,
    and all other columns pass through. Special tokens are ordinary text.
    """
    rows = documents.drop("token_ids")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, token_ids array<int>"
    return rows.mapInArrow(lambda batches: _encoded(batches, path), schema)


def digest_documents(documents: DataFrame, path: str) -> DataFrame:
    """Token count, and SHA-256 of the ids and of the bytes decoded from them, per row of ``documents`` (doc_id, text)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encoded(batches, path):
            ids = [own.values.to_numpy() for own in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(own) for own in ids], pa.int64()),
                    pa.array([hashlib.sha256(own.tobytes()).hexdigest() for own in ids]),
                    pa.array([hashlib.sha256(load(path).decode(own.tolist())).hexdigest() for own in ids]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table by ranks, reported as counts and digests."""
    return digest_documents(read_table(spark, source, "documents"), tokenizer_file())
