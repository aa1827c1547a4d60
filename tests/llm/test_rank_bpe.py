"""BPE by ranks against the tiktoken library, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import tiktoken

from tuneledger.llm import rank_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_and_digests_equal_the_library(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abest \n\té日😀\x85 '1", k=rng.randint(1, 200))) for _ in range(400)]
    texts += [None, "", " ", "a" * 3000, "é" * 40, " " * 700, "<|endoftext|>", "\x00" * 65, " ".join(texts[:200]) * 20]
    path = rank_bpe.tokenizer_file()
    coder = rank_bpe.load(path)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    want = [library.encode_ordinary(text or "") for text in texts]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "twice", "x", 1)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")
    encoded = rank_bpe.encode_documents(documents, path).collect()
    assert len(encoded) == len(rows)
    assert {row.doc_id: row.token_ids for row in encoded if row.doc_id is not None} == dict(enumerate(want))
    for row in rank_bpe.digest_documents(documents, path).where("doc_id is not null").collect():
        ids = want[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert rank_bpe.digest_documents(documents, rank_bpe.tokenizer_file()).count() == 0
