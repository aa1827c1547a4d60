"""Line deduplication by a log-template tree of fixed depth.

A line descends through its token count and its leading tokens. What follows
is cut into quarters, of which any two may hold variable fields; the other two
must agree, as must the leading tokens. Tokens with digits may always vary. A
template that recurs across different texts is boilerplate, and its lines are
dropped from every document. Long lines are prose, not templates, and must
agree in all but their numbers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.text import read_table, row_key, split_words
from tuneledger.session import ensure_checkpoint_dir

LEADING_TOKENS = 2
QUARTERS = 4
#: Lines of more tokens have no variable fields but their numbers.
LONGEST_TEMPLATE = 30


def _tokens(line: Column) -> Column:
    """Tokens of a line, those with digits replaced by a placeholder."""
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^\s0-9]*+[0-9]\S*", "<*>")).otherwise(line)
    return split_words(masked)


def _leaves(tokens: Column) -> Column:
    """Leaves that a line reaches: a hash of all that the template fixes, for each two quarters that must agree."""
    body = F.greatest(F.size(tokens) - LEADING_TOKENS, F.lit(0))

    def bound(k: int) -> Column:
        return F.floor(body * k / QUARTERS).cast("int")

    def part(k: int) -> Column:
        return F.xxhash64(F.lit(k), F.slice(tokens, bound(k) + (LEADING_TOKENS + 1), bound(k + 1) - bound(k)))

    head = F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS))
    known = F.struct(head.alias("head"), F.array(*map(part, range(QUARTERS))).alias("parts"))
    # The hashes are worked out once and then combined.
    return F.flatten(
        F.transform(
            F.array(known),
            lambda leaf: F.array(*[F.xxhash64(leaf["head"], leaf["parts"][a], leaf["parts"][b]) for a, b in combinations(range(QUARTERS), 2)]),
        )
    )


def _templates(text: Column) -> Column:
    """For every line of a text, the leaves it reaches; NULL for blank lines."""
    return F.transform(
        F.transform(F.split(text, "\n"), _tokens),
        lambda tokens: F.when(F.size(tokens) > LONGEST_TEMPLATE, F.array(F.xxhash64(tokens))).when(F.size(tokens) > 0, _leaves(tokens)),
    )


def drop_templates(documents: DataFrame, min_documents: int = 20) -> DataFrame:
    """``documents`` without lines whose template ``min_documents`` different texts share.

    Adds ``n_dropped``, the number of lines taken out of each text. NULL texts
    stay NULL, blank lines stay, every row is kept (its text may become
    empty), repeated rows are treated alike, and all other columns pass
    through, except that a column named ``n_dropped`` is replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    parsed = documents.select(*row_key("text"), _templates(F.col("text")).alias("lines")).checkpoint()
    # Copies have the same hash and count as one text.
    leaves = F.array_distinct(F.flatten(F.filter("lines", lambda leaves: leaves.isNotNull())))
    shared = (
        parsed.dropDuplicates(["row_hash"])
        .select(F.explode(leaves).alias("leaf"))
        .groupBy("leaf")
        .agg(F.count("*").alias("texts"))
        .where(F.col("texts") >= min_documents)
        .select("leaf")
    )
    dropped = (
        parsed.dropDuplicates(["row_id", "row_hash"])
        .select("row_id", "row_hash", F.posexplode("lines").alias("line", "leaves"))
        .select("row_id", "row_hash", "line", F.explode("leaves").alias("leaf"))
        .join(shared, "leaf", "left_semi")
        .groupBy("row_id", "row_hash")
        .agg(F.collect_set("line").alias("dropped"))
    )
    others = [F.col(f"document.{name}").alias(name) for name in documents.columns if name not in ("text", "n_dropped")]
    left = F.array_join(
        F.filter(F.split("document.text", "\n"), lambda line, i: ~F.array_contains("dropped", i)), "\n"
    )
    return (
        documents.select(F.struct("*").alias("document"), *row_key("text"))
        .join(dropped, ["row_id", "row_hash"], "left")
        .select(
            *others,
            F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(left).alias("text"),
            F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
        )
    )


def documents_without_templates(spark: SparkSession, source: str) -> DataFrame:
    """Every row of the ``documents`` table without its recurring template lines."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    return drop_templates(documents).select("doc_id", "n_dropped", "text")
