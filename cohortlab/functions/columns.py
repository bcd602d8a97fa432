"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Adult BMI bands, half-open [lo, hi) on unrounded BMI (WHO adult cut-offs).
BMI_BANDS: tuple[tuple[str, float | None, float | None], ...] = (
    ("underweight", None, 18.5),
    ("normal", 18.5, 25.0),
    ("overweight", 25.0, 30.0),
    ("obese_1", 30.0, 35.0),
    ("obese_2", 35.0, 40.0),
    ("obese_3", 40.0, None),
)
ADULT_AGE = 18

# Stress tiers on the 0-100 self-rating: low below 40, medium 40-64, high from 65.
STRESS_TIERS: tuple[tuple[str, int | None, int | None], ...] = (
    ("low", None, 40),
    ("medium", 40, 65),
    ("high", 65, None),
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim blanks; an empty result becomes NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def canonical_member(c: str | Column, members: Iterable[str]) -> Column:
    """Trimmed text; a value equal to a member ignoring case becomes that member."""
    t = blank_to_null(c)
    lowered = F.lower(t)
    expr = None
    for m in members:
        cond = lowered == F.lit(m.lower())
        expr = F.when(cond, F.lit(m)) if expr is None else expr.when(cond, F.lit(m))
    return expr.otherwise(t)


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def is_bad_number(c: str | Column, lo: float, hi: float) -> Column:
    """True when NULL, NaN or outside the inclusive range; never NULL itself."""
    c = col(c)
    return c.isNull() | F.isnan(c) | (c < F.lit(lo)) | (c > F.lit(hi))


def in_range(c: str | Column, lo: float, hi: float) -> Column:
    """True when non-NULL, not NaN and within the inclusive range; never NULL."""
    return ~is_bad_number(c, lo, hi)


def bmi(weight: str | Column, height_cm: str | Column) -> Column:
    """Weight over height in metres squared; NULL when height is 0 or missing."""
    m = col(height_cm) / F.lit(100.0)
    return F.try_divide(col(weight), m * m)


def band_of(value: Column, bands, age: Column | None = None, adult_age: int = ADULT_AGE) -> Column:
    """Label of the half-open band [lo, hi) holding ``value``; NULL for minors."""
    expr = None
    for label, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if age is not None:
        return F.when(age >= F.lit(adult_age), expr)
    return expr


def bmi_band(bmi_value: Column, age: Column | None = None) -> Column:
    return band_of(bmi_value, BMI_BANDS, age)


def stress_tier(stress: str | Column) -> Column:
    return band_of(col(stress), STRESS_TIERS)


def one_decimal(x: str | Column) -> Column:
    """Exactly one decimal, rounding the binary value half to even, no grouping commas.

    ``format_number`` rounds the exact double the way printf's ``%.1f`` does
    (``format_string`` and ``round`` do not), and keeps the sign of -0.0.
    """
    return F.regexp_replace(F.format_number(col(x), 1), ",", "")


# Calendar helpers computed from epoch microseconds, so they give UTC calendar
# values whatever the session time zone is.
def utc_date(ts: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def utc_week_monday(ts: str | Column) -> Column:
    d = utc_date(ts)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def utc_hour(ts: str | Column) -> Column:
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """floor((end - start) in seconds)."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("long")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))
