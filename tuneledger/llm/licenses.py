"""Licence scan by canonical digests.

Case, punctuation, copyright lines and equivalent spellings are normalised
away. The digest of an entire text then meets the digests of known licences
in a hash join. An entire text is the document, one of its paragraphs, or one
of its lines, so notices inside longer documents are found as well. A licence
of several paragraphs may stand anywhere: wherever a document begins like
one, the digest of as many characters as that licence has is looked up too.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneledger.llm.license_texts import LICENSES, SAME_SPELLING, full_texts
from tuneledger.llm.text import read_table

#: A line that names who holds the copyright; sentences of a licence may begin with the same words.
COPYRIGHT_LINE = (
    r"(?m)^[^\n\p{L}]*(?:copyright(?! (?:holder|owner|notice|law|license|interest|and |or |in |on ))"
    r"|\(c\)(?! (?:you|it|the|a|if|for|in|to|accompany|prohibit|convey|affirmer)\b)|©)[^\n]*\n?"
)
TITLE_LINE = r"(?m)^[^\n\p{L}\p{N}]*(?:the )?(?:mit|expat|isc|(?:new |modified |revised |simplified )?bsd(?: [0-9]-clause)?|[0-9]-clause bsd|zero-clause bsd)(?: no attribution)? license(?: \([^)\n]*\))?[^\n\p{L}\p{N}]*(?:\n|$)"
#: Where licences name their holder, and the words that stand for any holder.
HOLDERS = [
    (r"neither the name of [^.]{1,200}? nor the names of ", "neither the name of the holder nor the names of "),
    (r"software is provided by [^.]{1,200}?as is", "software is provided by the holder as is"),
    (r"in no event shall [^.]{1,200}? be\s", "in no event shall the holder be "),
]
#: What is not a letter or digit, and the number of a list item.
NOISE = r"^[^\p{L}\p{N}]*[0-9]{1,2}[.)]\s|[^\p{L}\p{N}]+"
#: So many canonical characters tell where a licence may begin.
START = 24
#: Where a licence can be found, the largest first.
KINDS = ["document", "paragraphs", "paragraph", "line"]


def _canonical_lines(text: Column) -> Column:
    """Lines of a text, each reduced to its letters and digits in one spelling."""
    folded = F.lower(F.coalesce(text, F.lit("")))
    marked = F.contains(folded, F.lit("copyright")) | F.contains(folded, F.lit("(c)")) | F.contains(folded, F.lit("©"))
    spelled = F.when(marked, F.regexp_replace(folded, COPYRIGHT_LINE, "")).otherwise(folded)
    for old, new in SAME_SPELLING:
        spelled = F.replace(spelled, F.lit(old), F.lit(new))
    general = F.regexp_replace(spelled, TITLE_LINE, "")
    for named, unnamed in HOLDERS:
        general = F.regexp_replace(general, named, unnamed)
    return F.transform(F.split(general, "\n"), lambda line: F.regexp_replace(line, NOISE, ""))


def _units(lines: str, passages: Column) -> Column:
    """Kind and canonical text of the document, its paragraphs and lines, each text once as the largest kind, and its ``passages``."""
    whole = F.array_join(lines, "")
    paragraphs = F.transform(F.split(F.array_join(lines, "\n"), "\n\n+"), lambda part: F.replace(part, F.lit("\n"), F.lit("")))

    def of(kind: str, texts: Column) -> Column:
        return F.transform(texts, lambda part: F.struct(F.lit(kind).alias("kind"), part.alias("text")))

    return F.concat(
        of("document", F.array(whole)),
        of("paragraphs", passages),
        of("paragraph", F.array_except(paragraphs, F.array(whole))),
        of("line", F.array_except(F.col(lines), F.concat(paragraphs, F.array(whole)))),
    )


def _canonical_texts(spark: SparkSession, texts: list[str]) -> list[str]:
    """Each text as :func:`_units` gives an entire document."""
    rows = spark.range(1).select(F.posexplode(F.array(*[F.lit(text) for text in texts])).alias("at", "text"))
    return [row.text for row in rows.select("at", F.array_join(_canonical_lines(F.col("text")), "").alias("text")).orderBy("at").collect()]


def _passages(whole: Column, known: list[str], appendices: list[str]) -> Column:
    """Parts of a document's canonical text that begin like a ``known`` text, cut to the length of each such text."""
    sizes: dict[str, set[int]] = {}
    for text in known:
        sizes.setdefault(text[:START], set()).add(len(text))
    # The advice after a licence quotes notices that the document itself does not give.
    given = whole
    for appendix in appendices:
        given = F.replace(given, F.lit(appendix), F.lit(""))
    begun = "|".join(f"{start}.{{0,{max(own) - START}}}" for start, own in sizes.items())
    # Looking ahead leaves the text to the next match, so that a notice within a licence is seen too.
    found = F.regexp_extract_all(given, F.lit(f"(?=({begun}))"), F.lit(1))
    lengths = F.create_map(*[part for start, own in sizes.items() for part in (F.lit(start), F.array(*map(F.lit, sorted(own))))])

    def cut(part: Column) -> Column:
        fitting = F.filter(lengths[F.left(part, F.lit(START))], lambda size: size <= F.length(part))
        return F.transform(fitting, lambda size: F.left(part, size))

    any_begun = reduce(or_, [F.contains(whole, F.lit(start)) for start in sizes])
    return F.when(any_begun, F.flatten(F.transform(found, cut))).otherwise(F.array().cast("array<string>"))


def scan(documents: DataFrame) -> DataFrame:
    """Licences stated in ``documents`` (doc_id, text).

    One row per document and licence: doc_id, ``license``, ``terms`` and
    ``found_in`` (document, paragraphs, paragraph or line, the largest that
    holds the licence's entire text). NULL, empty and other texts give no row, and
    repeated rows give one.
    """
    spark = documents.sparkSession
    full = full_texts()
    known = [*LICENSES, *[row[:3] for row in full]]
    texts = _canonical_texts(spark, [*[row[2] for row in known], *[row[3] for row in full]])
    several = [text for row, text in zip(known, texts) if "\n\n" in row[2]]
    appendices = [text for text in texts[len(known) :] if text]
    # A few dozen rows, whatever the size of the corpus. Of texts that are alike the first counts.
    named = {sha256(text.encode()).hexdigest(): row[:2] for row, text in reversed([*zip(known, texts)])}
    rows = [F.struct(*map(F.lit, (digest, *names))) for digest, names in named.items()]
    digests = spark.range(1).select(F.inline(F.array(*rows)).alias("digest", "license", "terms"))

    units = (
        documents.select("doc_id", _canonical_lines(F.col("text")).alias("lines"))
        .withColumn("passages", _passages(F.array_join("lines", ""), several, appendices))
        # The outer form keeps Spark from computing the units once more for a size filter below it.
        .select("doc_id", F.explode_outer(_units("lines", F.col("passages"))).alias("unit"))
        .where("unit.text != ''")
        .select("doc_id", "unit.kind", F.sha2("unit.text", 256).alias("digest"))
    )
    return (
        units.join(F.broadcast(digests), "digest")
        .groupBy("doc_id", "license", "terms")
        .agg(F.min(F.array_position(F.lit(KINDS), F.col("kind"))).alias("rank"))
        .select("doc_id", "license", "terms", F.element_at(F.lit(KINDS), F.col("rank").cast("int")).alias("found_in"))
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Licences stated in the ``documents`` table."""
    return scan(read_table(spark, source, "documents"))
