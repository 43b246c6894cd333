"""Column-level rules: parsing, id repair, ratios and formatting.

Every helper returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/4-digit-year text with one- or two-digit month and day.
US_DATE_REGEX = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Plain decimal number, optionally signed, optionally with an exponent.
NUMBER_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Digits of the longest id that is written out from scientific notation.
LONGEST_ID = 400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def us_date(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text to a date; anything else (ISO, 2/30, empty) is null."""
    c = col(c)
    return F.when(c.rlike(US_DATE_REGEX), F.try_to_date(c, "M/d/yyyy"))


def any_date(c: str | Column) -> Column:
    """Parse trimmed text written either as ``M/d/yyyy`` or as ISO ``yyyy-M-d``."""
    t = F.trim(col(c))
    return F.coalesce(
        F.when(t.rlike(US_DATE_REGEX), F.try_to_date(t, "M/d/yyyy")),
        F.when(t.rlike(ISO_DATE_REGEX), F.try_to_date(t, "yyyy-M-d")),
    )


def parse_number(c: str | Column) -> Column:
    """Trimmed decimal text as a double; null when it is not a plain number.

    ``NaN``, comma decimals, suffixes such as ``1.5d`` and empty text are null.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(NUMBER_REGEX), t.cast("double"))


def clean_amount(c: str | Column) -> Column:
    """Amount rule of the cleaning step: unparsable, null or negative becomes 0."""
    return F.greatest(F.lit(0.0), parse_number(c))


def canonical_id(c: str | Column) -> Column:
    """Canonical customer id text.

    The id is trimmed. If it is a number with an integer value (plain digits,
    a ``.0`` suffix or scientific notation), it becomes decimal integer text
    without sign plus, leading zeros or exponent. The value is read from its
    digits, never through binary floating point, so ids of any length keep
    every digit. Any other text stays trimmed; null stays null.
    """
    t = F.btrim(col(c), F.lit(" \t\n\r\f\v"))
    before, after = F.regexp_extract(t, r"^[+-]?(\d*)", 1), F.regexp_extract(t, r"\.(\d*)", 1)
    exponent = F.when(t.rlike("[eE]"), F.regexp_extract(t, r"[eE]([+-]?\d+)$", 1).try_cast("int")).otherwise(F.lit(0))
    # The digits up to the last that isn't 0, and where the decimal point is among them.
    digits = F.rtrim(F.concat(before, after), F.lit("0"))
    point = F.length(before).cast("long") + exponent
    number = F.ltrim(F.rpad(digits, F.greatest(F.least(point, F.lit(LONGEST_ID)), F.lit(0)).cast("int"), "0"), F.lit("0"))
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    text = (F.when(t.rlike(r"^-?[1-9]\d*$") | ~t.rlike(NUMBER_REGEX), t)
            .when(digits.rlike("^0*$"), F.lit("0"))
            .when((F.length(digits) <= point) & (point <= LONGEST_ID), F.concat(sign, number))
            .otherwise(t))
    # Only a null gives null. Said in this way, a filter for known ids looks at the stored column alone.
    return F.when(col(c).isNotNull(), F.coalesce(text, F.lit("")))


def contains_any(c: str | Column, markers: Iterable[str]) -> Column:
    """True when the lower-cased text contains any of ``markers``."""
    low = F.lower(col(c))
    out = None
    for m in markers:
        cond = F.contains(low, F.lit(m))
        out = cond if out is None else (out | cond)
    return F.coalesce(out, F.lit(False))


def ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den``; ``default`` when the denominator is 0 or null."""
    res = F.try_divide(num, F.when(den != 0, den))
    return res if default is None else F.coalesce(res, F.lit(default))


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den``, null when the denominator is 0 or null."""
    return F.lit(100.0) * ratio(num, den, None)


def clv(avg_basket: Column, frequency: Column, tenure_days: Column,
        margin: float = 0.35, years: float = 3.0, min_years: float = 0.1) -> Column:
    """Lifetime value: basket x frequency per tenure year x margin x horizon.

    Zero when tenure or frequency is not positive.
    """
    tenure_years = F.greatest(tenure_days.cast("double") / F.lit(365.25), F.lit(min_years))
    value = avg_basket * frequency / tenure_years * F.lit(margin) * F.lit(years)
    return F.when((tenure_days > 0) & (frequency > 0), value).otherwise(F.lit(0.0))


def signed_one_decimal(v: Column, suffix: str) -> Column:
    """``+12.3%`` style text: sign, value half-to-even at one decimal, suffix."""
    body = F.format_string("%.1f", F.abs(F.bround(v, 1)))
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("-")), body, F.lit(suffix))


def persona_name(name: Column, cluster: Column) -> Column:
    """Display name of a segment, ``Persona <id>`` when none is given."""
    return F.coalesce(name, F.concat(F.lit("Persona "), cluster.cast("string")))
