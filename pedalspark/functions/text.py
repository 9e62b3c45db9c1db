"""Text helpers: numeric-text tests, casts of legacy text, labels and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the forecast precipitation-type codes (none, rain, rain/snow,
# snow, shower) and of any other code, exactly as the dashboard shows them.
PRECIPITATION_LABELS = {
    0: "맑음 ☀️",
    1: "비 🌧",
    2: "비/눈 🌨",
    3: "눈 ❄️",
    4: "소나기 ☔️",
}
UNKNOWN_LABEL = "알 수 없음"

#: An optionally signed integer.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
#: An optionally signed decimal number, in plain or exponent notation.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space (blanks, tabs and line breaks)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def is_integer_text(c) -> Column:
    """True when the text, trimmed, is an optionally signed integer."""
    return strip_space(c).rlike(INTEGER_TEXT)


def is_decimal_text(c) -> Column:
    """True when the text, trimmed, is a finite decimal number."""
    t = strip_space(c)
    return t.rlike(DECIMAL_TEXT) & ~F.isnan(t.try_cast("double")) & (
        F.abs(t.try_cast("double")) < F.lit(float("inf"))
    )


def blank_tolerant_cast(c, dtype: str) -> Column:
    """Cast text, turning '' (after trimming) into NULL; any other bad text fails the job."""
    return strict_cast(F.nullif(strip_space(c), F.lit("")), dtype)


def strict_cast(c, dtype: str) -> Column:
    """Cast text to a number; under ANSI mode bad or blank text fails the job.

    A plain cast to double also takes ``1.5d``, ``NaN`` and ``Infinity``; here they fail.
    """
    value = _c(c)
    if dtype != "double":
        return value.cast(dtype)
    failure = F.raise_error(F.concat(F.lit("not a decimal number: "), value)).cast("double")
    return F.when(value.isNull() | is_decimal_text(value), value.cast("double")).otherwise(failure)


def precipitation_code(value) -> Column:
    """The integer code of a precipitation-type value: 0 for NULL or '', else the
    trimmed text read as an optionally signed integer; NULL when it is not one."""
    v = _c(value)
    t = strip_space(v)
    return (
        F.when(v.isNull() | (v == ""), F.lit(0).cast("long"))
        .when(t.rlike(INTEGER_TEXT), t.try_cast("long"))
    )


def precipitation_label(value) -> Column:
    """Display label of a precipitation-type value; unknown codes get the unknown label."""
    mapping = F.create_map(*[x for k, v in PRECIPITATION_LABELS.items() for x in (F.lit(k).cast("long"), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, precipitation_code(value)), F.lit(UNKNOWN_LABEL))


def thousands(c) -> Column:
    """An integer as decimal text with commas between groups of three digits."""
    return F.format_number(_c(c).cast("long"), 0)


def round_half_even_text(x, places: int = 1) -> Column:
    """A double as text rounded to ``places`` decimals by its exact binary value.

    Exact ties go to the even digit, as C's printf does. Spark's own rounding reads
    the shortest decimal form instead (0.35 would become 0.4, though the double is
    just below 0.35), so the product ``x * 10**places`` is computed exactly as a
    rounded value plus its error term (Dekker's two-product) and the error decides
    the ties. ``places`` is at most 3, so the scale factor splits exactly.
    """
    if not 0 <= places <= 3:
        raise ValueError("places must be between 0 and 3")
    scale = float(10 ** places)
    v = _c(x).cast("double")
    p = v * F.lit(scale)
    c = v * F.lit(134217729.0)
    hi = c - (c - v)
    lo = v - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p)
    frac = p - f
    up = (frac > 0.5) | (
        (frac == 0.5) & ((err > 0) | ((err == 0) & (F.pmod(f, F.lit(2)) == 1)))
    )
    k = f + F.when(up, 1).otherwise(0)
    text = F.format_string(f"%.{places}f", k / F.lit(scale))
    # A negative value that rounds to zero keeps its sign, as does -0.0 itself.
    negative = (v < 0) | ((v == 0) & v.cast("string").startswith("-"))
    negative_zero = (k == 0) & negative
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        negative_zero, F.concat(F.lit("-"), text)
    ).otherwise(text)
