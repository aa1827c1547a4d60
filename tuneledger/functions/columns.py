"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AsOf = str | dt.date | Column | None

#: White space of any script at either end of a text.
EDGE_SPACE = r"^[\s\p{Z}\x85]+|[\s\p{Z}\x85]+$"

#: The letters that Korean syllables are composed of, in the order in which their code points count.
LEADS, VOWELS, TAILS = ("".join(map(chr, range(first, last + 1))) for first, last in ((0x1100, 0x1112), (0x1161, 0x1175), (0x11A8, 0x11C2)))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def line_revenue(price: str = "unit_price", qty: str = "quantity") -> Column:
    """unit_price x quantity of an invoice line, as an exact decimal."""
    return F.col(price) * F.col(qty).cast("decimal(10,0)")


def half_up_div(numerator: str, denominator: str, scale: int) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to ``scale`` digits.

    Both arguments are SQL expressions with integral values (unscaled cents,
    counts); the denominator must be positive. The quotient is taken on whole
    numbers, so the result is rounded once from the exact ratio, instead of
    first to Spark's six-digit decimal mean and then again to ``scale``.
    NULL when the denominator is NULL or 0.
    """
    num = f"(CAST({numerator} AS DECIMAL(38,0)) * {10 ** scale})"
    den = f"CAST({denominator} AS DECIMAL(38,0))"
    quotient = (
        f"CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL "
        f"WHEN {num} < 0 THEN -((2 * -{num} + {den}) div (2 * {den})) "
        f"ELSE (2 * {num} + {den}) div (2 * {den}) END"
    )
    return F.expr(f"CAST({quotient} AS DECIMAL(38,0)) / {10 ** scale}").cast(
        f"decimal(38,{scale})"
    )


def cents(col: str) -> str:
    """SQL text for a DECIMAL(_,2) column as whole cents."""
    return f"CAST({col} * 100 AS DECIMAL(38,0))"


def half_up_mean(total: str, count: str, scale: int = 2, money: bool = True) -> Column:
    """Mean ``total / count`` rounded half away from zero from the exact ratio.

    ``total`` is a money sum (two decimals) when ``money`` is true, else an
    integer sum.
    """
    if money:
        return half_up_div(cents(total), f"({count}) * 100", scale)
    return half_up_div(total, count, scale)


def as_of_date(as_of: AsOf) -> Column:
    """The report date as a DATE column: today when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def extract_close(invoice: DataFrame) -> Column:
    """The day after the newest invoice date, as a scalar subquery.

    Scheduled jobs report as of the close of the extract rather than the wall
    clock, so rerunning an old extract gives the same answer.
    """
    newest = invoice.select(F.max("invoice_date")).scalar()
    return F.date_add(F.to_date(newest), 1)


def years_before(as_of: AsOf, years: int = 1) -> Column:
    """``as_of`` minus whole calendar years; 29 February becomes 28 February."""
    return F.add_months(as_of_date(as_of), -12 * years)


def month_start(ts: str) -> Column:
    """First day of the calendar month of a timestamp or date column."""
    return F.trunc(F.to_date(F.col(ts)), "month")


@cache
def _accent_map() -> tuple[str, str]:
    """(accented letters, their base letters) of all scripts.

    Built by rule: a letter whose canonical decomposition (NFD) is one
    character followed by nothing but combining marks maps to that character.
    """
    accented, plain = [], []
    for letter in map(chr, range(0xC0, sys.maxunicode + 1)):
        parts = unicodedata.normalize("NFD", letter)
        if parts != letter and all(unicodedata.category(mark).startswith("M") for mark in parts[1:]):
            accented.append(letter)
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


def _spell_syllables(text: Column) -> Column:
    """Korean syllables as the letters they are composed of, computed from their code points."""

    def spelled(letter: Column) -> Column:
        number = F.ascii(letter) - 0xAC00
        lead = F.substring(F.lit(LEADS), (number / 588).cast("int") + 1, 1)
        vowel = F.substring(F.lit(VOWELS), (number % 588 / 28).cast("int") + 1, 1)
        tail = F.when(number % 28 > 0, F.substring(F.lit(TAILS), number % 28, 1)).otherwise("")
        return F.when(letter.between("\uac00", "\ud7a3"), F.concat(lead, vowel, tail)).otherwise(letter)

    letters = F.array_join(F.transform(F.split(text, ""), spelled), "")
    return F.when(text.rlike("[\uac00-\ud7a3]"), letters).otherwise(text)


def fold_name(col: str) -> Column:
    """Text compared without case, accents or surrounding white space.

    Letters lose their accents whether these are part of the letter or
    separate marks, and Korean syllables equal their separate letters.
    Upper-casing first makes spellings that differ only in case equal
    ('Straße', 'STRASSE'). All of it runs JVM-side.
    """
    # Marks go between the two case changes, as Spark reduces lower(upper(x)) to lower(x).
    bare = F.regexp_replace(F.upper(F.translate(F.col(col), *_accent_map())), r"\p{M}+", "")
    return _spell_syllables(F.regexp_replace(F.lower(bare), EDGE_SPACE, ""))
