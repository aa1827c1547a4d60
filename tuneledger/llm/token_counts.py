"""Exact token counts for every context limit from one histogram of encoded lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneledger.llm.bpe import count_tokens, tokenizer_file
from tuneledger.llm.text import read_table
from tuneledger.session import ensure_checkpoint_dir

BLOCK = 1024


def length_totals(lengths: DataFrame) -> DataFrame:
    """Totals for every length in ``lengths`` (``n_tokens``, one row per document; NULL counts as 0).

    Per distinct length, taken as the context limit ``n_tokens``:
    ``documents`` of just that length, ``longer`` documents, ``quantile``
    (share of documents no longer than it), ``tokens_within`` (all tokens of
    those documents) and ``tokens_truncated`` (all tokens if every document
    is cut at the limit). A limit between two lengths has the answers of the
    lower one, with its own value in place of ``n_tokens`` for the cut ones.
    """
    ensure_checkpoint_dir(lengths.sparkSession)
    histogram = (
        lengths.groupBy(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"))
        .agg(F.count("*").alias("documents"))
        .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
        .withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
        .checkpoint()
    )
    # Suffix sums in two levels: over blocks, of which there are few, and within each block.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (
        histogram.groupBy("block")
        .agg(F.sum("documents").alias("block_documents"), F.sum("tokens").alias("block_tokens"))
        .select(
            "block",
            *[F.coalesce(F.sum(f"block_{name}").over(above), F.lit(0)).alias(f"{name}_above") for name in ("documents", "tokens")],
            *[F.sum(f"block_{name}").over(everything).alias(f"all_{name}") for name in ("documents", "tokens")],
        )
    )
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)

    def longer(name: str):
        return F.coalesce(F.sum(name).over(inside), F.lit(0)) + F.col(f"{name}_above")

    return (
        histogram.join(blocks, "block")
        .withColumns({"longer": longer("documents"), "longer_tokens": longer("tokens")})
        .select(
            "n_tokens",
            "documents",
            "longer",
            (1 - F.col("longer") / F.col("all_documents")).alias("quantile"),
            (F.col("all_tokens") - F.col("longer_tokens")).alias("tokens_within"),
            (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer") * F.col("n_tokens")).alias("tokens_truncated"),
        )
    )


def document_token_totals(spark: SparkSession, source: str) -> DataFrame:
    """Token totals of the ``documents`` table for every encoded length as the limit."""
    return length_totals(count_tokens(read_table(spark, source, "documents"), tokenizer_file()))
