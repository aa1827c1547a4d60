"""Benchmark decontamination by template windows.

Numbers, units and names become typed placeholders, so that a question asked
again with other values still has the same template. Windows of the
documents' templates meet those of the benchmark in a hash join. The values
behind the placeholders then have to map consistently from the item to each
occurrence; a real copy or a re-parameterised question passes, chance does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.text import read_table, row_key

WINDOW = 5
#: Lengths of an item within which the parts of one occurrence lie.
STRETCH = 4

UNITS = "km|cm|mm|m|kg|mg|g|ml|l|h|min|s|hours?|minutes?|seconds?|days?|weeks?|years?|miles?|meters?|metres?|grams?|litres?|liters?|dollars?|euros?|cents?|percent"
#: A capitalised word within a sentence, a unit after a number, a number.
NAME = r"\p{Lu}(?<=[\p{Ll},;] .)\p{Ll}+"
UNIT = rf"\b(?<=[0-9] ?)(?:{UNITS})\b"
NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
SLOT = f"{NAME}|{UNIT}|{NUMBER}"
#: A quick test that every text with a slot passes.
MAY_HAVE_SLOT = r"[0-9]|\p{Lu}(?<=[\p{Ll},;] .)"


#: A token of a text whose slots are marked with a leading sign.
TOKEN = rf"§{NUMBER}|§?[\p{{L}}\p{{N}}]+"


def _tokens(text: Column) -> Column:
    """Letters and digits of a text in runs; a slot keeps its spelling behind a sign."""
    marked = F.regexp_extract_all(F.regexp_replace(text, SLOT, " §$0 "), F.lit(f"({TOKEN})"), 1)
    plain = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.when(text.rlike(MAY_HAVE_SLOT), marked).otherwise(plain)


def _typed(token: Column) -> Column:
    """A placeholder for a slot, the word itself in lower case otherwise."""
    kind = F.when(token.rlike("^§[0-9]"), "§number").when(token.rlike(r"^§\p{Lu}"), "§name").otherwise("§unit")
    return F.when(token.startswith("§"), kind).otherwise(F.lower(token))


def _windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Add ``windows`` of each of the ``sizes``: the hash of their template, and the values of the slots in them.

    A window carries its own few values only, so a text costs what its length
    does however many slots it has.
    """
    rows = texts.withColumn("tokens", _tokens(F.col("text")))
    slotted = F.exists("tokens", lambda token: token.startswith("§"))
    rows = rows.withColumn("slotted", slotted).withColumn(
        "typed", F.when(F.col("slotted"), F.transform("tokens", _typed)).otherwise(F.col("tokens"))
    )

    def of_size(size: int) -> Column:
        def window(_: Column, i: Column) -> Column:
            # Very short texts are looked for as they are, as their template would be found everywhere.
            words = [F.get("typed", i + k) if size == WINDOW else F.lower(F.ltrim(F.get("tokens", i + k), F.lit("§"))) for k in range(size)]
            own = F.filter(F.slice("tokens", i + 1, size), lambda token: token.startswith("§"))
            values = F.when(F.col("slotted") & F.lit(size == WINDOW), F.transform(own, F.lower))
            return F.struct(F.xxhash64(F.lit(size), *words).alias("window"), i.alias("at"), values.alias("values"), F.lit(size).alias("size"))

        return F.transform(F.slice("typed", 1, F.greatest(F.size("typed") - (size - 1), F.lit(0))), window)

    return rows.withColumn("windows", F.concat(*map(of_size, sizes)))


def _consistent(pairs: Column) -> Column:
    """Whether every value of the item has a single counterpart."""
    return F.size(pairs) == F.size(F.array_distinct(pairs["theirs"]))


def _joined(parts: Column) -> Column:
    """Places and pairs of the first part and of every later one that adds places and agrees with those before."""

    def add(found: Column, part: Column) -> Column:
        both = F.struct(
            F.array_union(found["places"], part["places"]).alias("places"), F.array_union(found["pairs"], part["pairs"]).alias("pairs")
        )
        wanted = (F.size(both["places"]) > F.size(found["places"])) & _consistent(both["pairs"])
        return F.when(wanted, both).otherwise(found)

    first = F.get(parts, F.lit(0))
    return F.aggregate(parts, F.struct(first["places"].alias("places"), first["pairs"].alias("pairs")), add)


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """Benchmark items that documents contain, as they are or with other values.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Returns
    one row per document and item whose template windows are in the document
    to at least ``min_coverage``, with values that map consistently within the
    occurrence: doc_id, item_id, ``coverage``, ``reworded``
    (true if a value differs), and row_id and row_hash, which name the
    document's row. Items below five words are found where they stand
    unchanged. NULL and empty texts contain nothing and are not contained;
    repeated rows give one finding. Items that share an id, or have none, are
    each looked for, and reported once per document.
    """
    texts = benchmark.select("item_id", "text").where("text is not null").distinct()
    tokens = F.size(_tokens(F.col("text")))
    # An item below the usual size has one window, its whole; there are only so many such sizes.
    short = [row.size for row in texts.select(tokens.alias("size")).where(f"size between 1 and {WINDOW - 1}").distinct().collect()]
    items = (
        _windows(texts, [WINDOW, *short])
        .withColumn("words", F.size("tokens"))
        .select("item_id", F.xxhash64("text").alias("item"), "words", F.explode("windows").alias("theirs"))
        .where(F.col("theirs.size") == F.least("words", F.lit(WINDOW)))
        .select("item_id", "item", F.greatest(F.col("words") - (WINDOW - 1), F.lit(1)).alias("length"), "theirs", "theirs.window")
    )
    found = (
        _windows(documents.where(F.col("text").isNotNull()).select("doc_id", "text", *row_key("text")), [WINDOW, *short])
        # The outer form keeps Spark from computing the windows once more for a size filter below it.
        .select("doc_id", "row_id", "row_hash", F.explode_outer("windows").alias("ours"))
        .select("*", "ours.window")
        .join(items, "window")
    )
    none = F.array().cast("array<string>")
    pairs = F.zip_with(
        F.coalesce("theirs.values", none),
        F.coalesce("ours.values", none),
        lambda theirs, ours: F.struct(theirs.alias("theirs"), ours.alias("ours")),
    )
    changed = F.exists("pairs", lambda pair: ~pair["theirs"].eqNullSafe(pair["ours"]))
    document = ["doc_id", "row_id", "row_hash", "item_id", "item", "length"]
    shift = F.col("ours.at") - F.col("theirs.at")
    aligned = (
        found.select(*document, F.col("theirs.at").alias("place"), shift.alias("shift"), pairs.alias("pairs"))
        # A window of placeholders alone, as in a row of numbers, says nothing unless its values agree.
        .where((F.size("pairs") < WINDOW) | ~changed)
        .groupBy(*document, "shift")
        .agg(F.collect_set("place").alias("places"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
        .where(_consistent(F.col("pairs")))
    )
    # Inserted words split an occurrence into parts with other shifts. Parts meet within overlapping stretches
    # of a few times the item's length, so there are never more of them than such a stretch has words.
    stretch = F.floor(F.col("shift") / (STRETCH * F.col("length")))
    part = F.struct(F.size("places").alias("size"), (~changed).alias("verbatim"), F.col("shift"), F.col("places"), F.col("pairs"))
    occurrences = (
        aligned.select(*document, part.alias("part"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
        .groupBy(*document, "stretch")
        .agg(F.sort_array(F.collect_list("part"), asc=False).alias("parts"))
        .select(*document, _joined(F.col("parts")).alias("joined"))
        .select(*document, (F.size("joined.places") / F.col("length")).alias("coverage"), F.col("joined.pairs").alias("pairs"))
        .where(F.col("coverage") >= min_coverage)
    )
    best = F.max(F.struct("coverage", (~changed).alias("verbatim"))).alias("best")
    return (
        occurrences.groupBy("doc_id", "row_id", "row_hash", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.coverage", (~F.col("best.verbatim")).alias("reworded"), "row_id", "row_hash")
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that contain a benchmark item; columns stay as they are."""
    leaks = find_leaks(documents, benchmark).select("row_id", "row_hash")
    return (
        documents.select(F.struct("*").alias("document"), *row_key("text"))
        .join(leaks, ["row_id", "row_hash"], "left_anti")
        .select("document.*")
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    leaks = find_leaks(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", "reworded")
