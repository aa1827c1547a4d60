"""Quality rules: text statistics and cross-document line frequency.

Lines that many different documents of one host repeat are page furniture
(menus, notices, banners). They are removed, and a document that consists
almost only of such lines is rejected. Exact copies of a text count as one
document. Everything runs as built-in Spark functions over one pass of the
texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.text import read_table, row_key, split_words
from tuneledger.session import ensure_checkpoint_dir

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
#: What makes a line more than blank.
VISIBLE = r"[^\x20\x09-\x0D]"


def _folded(line: Column) -> Column:
    """What counts as the same line: case and outer spaces aside."""
    return F.xxhash64(F.trim(F.lower(line)))


def _joined(hashes: str, step: int) -> Column:
    """Hashes of windows twice as long: each entry combined with the one ``step`` places on."""
    return F.transform(hashes, lambda first, i: F.xxhash64(first, F.get(hashes, i + step)))


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows that occur at least twice in their text."""
    # A repeated 8-word window holds repeated 4-word windows, so texts without
    # those are done early. Window entries past the last whole window go.
    doubled = (
        rows.withColumn("one", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("two", _joined("one", 1))
        .withColumn("four", _joined("two", 2))
        .withColumn("four", F.when(F.size(F.array_distinct("four")) < F.size("four"), F.col("four")))
        .withColumn("eight", F.slice(_joined("four", 4), 1, F.greatest(F.size("four") - (REPEAT_WINDOW - 1), F.lit(0))))
    )
    placed = doubled.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("eight")) < F.size("eight"),
            F.sort_array(F.transform("eight", lambda window, i: F.struct(window.alias("window"), i.alias("at")))),
        ),
    )

    def same(entry: Column, i: Column) -> Column:
        return F.coalesce(entry["window"] == F.get("placed", i)["window"], F.lit(False))

    repeated = placed.withColumn(
        "starts",
        F.sort_array(
            F.transform(
                F.filter("placed", lambda entry, i: same(entry, i - 1) | same(entry, i + 1)),
                lambda entry: entry["at"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform(
            "starts",
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), F.coalesce(F.get("starts", i + 1) - start, F.lit(REPEAT_WINDOW))
            ),
        ),
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def _profiles(documents: DataFrame) -> DataFrame:
    """One narrow row per document: its statistics, and hash and length of its lines."""
    rows = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("host"),
        F.coalesce("text", F.lit("")).alias("text"),
        *row_key("source", "text"),
    )
    parts = rows.withColumns(
        {
            "words": split_words(F.col("text")),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(VISIBLE)),
        }
    )
    return _repeated_words(parts).select(
        "doc_id",
        "host",
        "row_id",
        "row_hash",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform("lines", lambda line: F.struct(_folded(line).alias("line"), F.length(line).alias("size"))).alias("lines"),
    )


def judge(
    documents: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_line_documents: int = 20,
    min_left_percent: int = 20,
) -> DataFrame:
    """Statistics and verdict per document of ``documents`` (doc_id, text, source).

    A document fails the base rules if it has fewer than ``min_words`` words
    or more than ``max_repeat_percent`` of them lie in repeated 8-word
    windows. It is depleted if lines that ``max_line_documents`` or more
    different texts of its host share hold all but ``min_left_percent``
    of its characters. ``removed`` lists the hashes of those lines.

    NULL texts count as empty and fail; documents without a source form one
    host; every row, repeated or not, gets its own verdict; other columns are
    ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    profiles = _profiles(documents).checkpoint()
    # A row's hash covers its host and text, so copies have the same one and count once.
    texts = profiles.groupBy("row_hash").agg(F.first("host").alias("host"), F.first("lines.line").alias("lines"))
    frequent = (
        texts.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= max_line_documents)
        .select("host", "line")
    )
    removed = (
        profiles.select("host", "row_id", "row_hash", F.explode(F.array_distinct("lines")).alias("entry"))
        .select("host", "row_id", "row_hash", "entry.line")
        .join(frequent, ["host", "line"], "left_semi")
        .groupBy("row_id", "row_hash")
        .agg(F.collect_set("line").alias("removed"))
    )
    def length(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, entry: total + entry["size"])

    left = F.filter("lines", lambda entry: ~F.array_contains("removed", entry["line"]))
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return (
        profiles.join(removed, ["row_id", "row_hash"], "left")
        .withColumn("left_percent", F.when(F.col("removed").isNull(), 100.0).otherwise(100.0 * length(left) / length(F.col("lines"))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("left_percent") >= min_left_percent))
        .drop("lines", "host")
    )


def keep_good(documents: DataFrame, **rules: int) -> DataFrame:
    """The documents that :func:`judge` keeps, without the lines it removes; columns stay as they are."""
    verdicts = (
        judge(documents, **rules).where("kept").select("row_id", "row_hash", "removed").dropDuplicates(["row_id", "row_hash"])
    )
    columns = [F.col(f"document.{name}").alias(name) for name in documents.columns if name != "text"]
    keyed = documents.select(F.struct("*").alias("document"), *row_key("source", "text"))
    kept_lines = F.array_join(
        F.filter(
            F.split("document.text", "\n"),
            lambda line: ~F.array_contains("removed", _folded(line)),
        ),
        "\n",
    )
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(kept_lines).alias("text")
    joined = keyed.join(verdicts, ["row_id", "row_hash"]).select(*columns, text)
    return joined.select(*documents.columns)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality statistics and verdict for every row of the ``documents`` table."""
    return judge(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "left_percent",
    )
