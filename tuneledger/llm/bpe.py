"""Byte-level BPE by speculation and verification, and its inverse.

Greedy longest match proposes tokens for each new word. A proposal is the BPE
result exactly if every adjacent pair of its tokens is compatible, that is,
if the pair's joined bytes encode to that pair. Pairs are tested in bulk and
remembered; only words with an incompatible pair go through exact merging.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.text import read_table

#: How byte-level BPE splits a text into words, and white space as it defines it.
SPACE = r"\p{White_Space}"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?![^{SPACE}])|{SPACE}+"
)
#: A single space between two visible characters: a word always starts there.
SAFE_CUT = regex.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
PIECE_CHARS = 1 << 18
#: Words that are looked up, verified and joined together.
BULK_WORDS = 200_000
#: Words, and token pairs, that are remembered before the older half is let go.
REMEMBERED = 400_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that the vocabulary file writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = dict.fromkeys(range(max([*self.ids.values(), *self.special.values()]) + 1), b"")
        self.pieces |= {i: token for token, i in self.ids.items()}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        # Length of the longest token behind three leading bytes.
        self.longest: dict[bytes, int] = {}
        for token in self.ids:
            self.longest[token[:3]] = max(self.longest.get(token[:3], 1), len(token))
        # In this vocabulary a token's id is also its merge rank, which is all that exact merging needs.
        self._merger = tiktoken.Encoding("merge", pat_str=r"(?s).+", mergeable_ranks=self.ids, special_tokens={})
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        lengths = np.array([len(self.pieces[i]) for i in range(len(self.pieces))])
        self._lengths, self._starts = lengths, np.cumsum(lengths) - lengths
        self._letters = np.frombuffer(b"".join(self.pieces[i] for i in range(len(self.pieces))), np.uint8)
        self.words: dict[str, bytes] = {}
        self.older_words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merge(self, word: bytes) -> list[int]:
        """Exact BPE of one word: join the pair of lowest rank until none is left."""
        return self._merger._encode_single_piece(word)

    def _propose(self, word: bytes) -> list[int]:
        found, at, ids, longest = [], 0, self.ids, self.longest
        while at < len(word):
            end = min(len(word), at + longest.get(word[at : at + 3], 2))
            while (token := ids.get(word[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not remembered, and remember them."""
        if len(self.words) > REMEMBERED:
            self.words, self.older_words = {}, self.words
        if len(self.pairs) > REMEMBERED:
            self.pairs = {}
        known, older, special = self.words, self.older_words, self.special
        new = [word for word in words if word not in known]
        known |= {word: older[word] for word in new if word in older}
        known |= {word: special[word].to_bytes(4, "little") for word in new if word in special}
        spelled = [(word, word.encode()) for word in new if word not in known]
        if not spelled:
            return
        proposed = [self._propose(raw) for _, raw in spelled]
        sizes = np.array([len(tokens) for tokens in proposed])
        flat = np.array([token for tokens in proposed for token in tokens], np.int64)
        # Every token is paired with the next one, and a word's last token with itself alone.
        last = np.cumsum(sizes) - 1
        following = np.append(flat[1:], 0)
        following[last] = len(self.pieces)
        keys, place = np.unique(flat * (len(self.pieces) + 1) + following, return_inverse=True)
        fits = np.empty(len(keys), bool)
        for i, key in enumerate(keys.tolist()):
            if (fit := self.pairs.get(key)) is None:
                pair = [token for token in divmod(key, len(self.pieces) + 1) if token < len(self.pieces)]
                fit = self.pairs[key] = self.merge(b"".join(self.pieces[token] for token in pair)) == pair
            fits[i] = fit
        sound = np.logical_and.reduceat(fits[place], last - sizes + 1)
        encoded = flat.astype("<u4").tobytes()
        ends = (4 * (last + 1)).tolist()
        for (word, raw), good, size, end in zip(spelled, sound.tolist(), sizes.tolist(), ends):
            known[word] = encoded[end - 4 * size : end] if good else np.array(self.merge(raw), "<u4").tobytes()

    def split(self, text: str) -> Iterator[list[str]]:
        """Words of a text, in lists of bounded length."""
        for part in self.split_special.split(text) if self.split_special else [text]:
            at = 0
            while at < len(part):
                cut = SAFE_CUT.search(part, at + PIECE_CHARS) if len(part) - at > PIECE_CHARS else None
                piece = part[at : cut.start() if cut else len(part)]
                yield [piece] if piece in self.special else WORDS.findall(piece)
                at += len(piece)

    def encode_pieces(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """Place of a text, and a piece of its ids as little-endian 32-bit integers.

        Pieces come in order. Long texts have several, so memory stays small.
        """
        waiting: list[tuple[int, list[str]]] = []
        held = 0
        for place, text in enumerate(texts):
            for words in self.split(text):
                waiting.append((place, words))
                held += len(words)
                if held > BULK_WORDS:
                    yield from self._encode(waiting)
                    waiting, held = [], 0
        yield from self._encode(waiting)

    def _encode(self, pieces: list[tuple[int, list[str]]]) -> Iterator[tuple[int, bytes]]:
        self.learn(set().union(*[words for _, words in pieces]))
        for place, words in pieces:
            yield place, b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(piece for _, piece in self.encode_pieces([text])), "<u4")

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes behind a run of ids."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        return self._letters[places].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_loaded: dict[str, ByteBpe] = {}


def load(path: str) -> ByteBpe:
    """One encoder per file and Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` with ``token_ids`` (array<int>) for each text; an existing column of that name is replaced.

    NULL and empty texts have no tokens; every row is kept.
    """
    rows = documents.drop("token_ids")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, token_ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                pieces: list[list[bytes]] = [[] for _ in range(part.num_rows)]
                for place, piece in bpe.encode_pieces(text.as_py() or "" for text in part.column("text")):
                    pieces[place].append(piece)
                ids = [np.frombuffer(b"".join(own), np.int32) for own in pieces]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(offsets), values)], [*part.schema.names, "token_ids"]
                )

    return rows.mapInArrow(encode, schema)


def digest_documents(documents: DataFrame, path: str) -> DataFrame:
    """Token count, and SHA-256 of the ids and of the text decoded from them, per row of ``documents``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            counts = [0] * batch.num_rows
            ids_hashes = [hashlib.sha256() for _ in counts]
            text_hashes = [hashlib.sha256() for _ in counts]
            for place, piece in bpe.encode_pieces(text.as_py() or "" for text in batch.column("text")):
                counts[place] += len(piece) // 4
                ids_hashes[place].update(piece)
                text_hashes[place].update(bpe.decode(np.frombuffer(piece, "<u4")).encode())
            hashes = [[one.hexdigest() for one in many] for many in (ids_hashes, text_hashes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), *[pa.array(many, pa.string()) for many in hashes]],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def count_tokens(documents: DataFrame, path: str) -> DataFrame:
    """``n_tokens``, the encoded length of each text, one row per document and nothing else."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            for place, piece in bpe.encode_pieces(text.as_py() or "" for text in batch.column("text")):
                counts[place] += len(piece) // 4
            yield pa.RecordBatch.from_arrays([pa.array(counts)], ["n_tokens"])

    return documents.select("text").mapInArrow(count, "n_tokens long")


def document_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table, reported as counts and digests."""
    return digest_documents(read_table(spark, source, "documents"), tokenizer_file())
