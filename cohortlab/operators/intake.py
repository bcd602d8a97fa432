"""Profile intake: validation, repair, default filling and cleaning.

These mirror what the profile form does for one person, applied to every row
of a table at once. All of it is narrow, per-row column work; the only shuffle
is the de-duplication of re-sent copies by ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import blank_to_null, canonical_member, is_bad_number
from cohortlab.schema import (
    ATTRIBUTE_COLUMNS,
    FIELD_BY_NAME,
    FORM_COLUMNS,
    FORM_FIELDS,
    MTRANS_ALIASES,
    STUDY_COLUMNS,
    ZERO_AS_MISSING_FIELDS,
)

VERDICT_COLUMNS = ["event_id", "person_id", "ts", "accepted", "violations"]


def field_is_bad(name: str) -> Column:
    """Strict check of one form field: NULL, NaN, out of range, or not exactly a member."""
    f = FIELD_BY_NAME[name]
    c = F.col(name)
    if f.is_text:
        return c.isNull() | ~c.isin(list(f.members))
    return is_bad_number(c, f.lo, f.hi)


def violations_of(fields: list[str] | None = None) -> Column:
    """Array of the failing field names, in form order; empty when all pass."""
    names = fields or FORM_COLUMNS
    return F.array_compact(F.array(*[F.when(field_is_bad(n), F.lit(n)) for n in names]))


def check_submissions(df: DataFrame) -> DataFrame:
    """Add ``violations`` and ``accepted`` (true exactly when nothing failed)."""
    return df.withColumn("violations", violations_of()).withColumn(
        "accepted", F.size("violations") == F.lit(0)
    )


def strict_verdicts(submissions: DataFrame) -> DataFrame:
    """One verdict per distinct event: the submit button's all-or-nothing check.

    The check is computed before de-duplication so only the five slim verdict
    columns cross the shuffle that collapses re-sent copies.
    """
    return check_submissions(submissions).select(*VERDICT_COLUMNS).dropDuplicates(["event_id"])


def accepted_submissions(submissions: DataFrame, distinct: bool = True) -> DataFrame:
    """Accepted submissions with keys, times and all 18 typed fields.

    With ``distinct=False`` re-sent copies are kept; callers that only take
    per-person extremes (latest, first) do not need the extra shuffle.
    """
    cols = ["event_id", "ts", "received_at", "person_id"] + FORM_COLUMNS
    out = check_submissions(submissions).filter("accepted").select(*cols)
    return out.dropDuplicates(["event_id"]) if distinct else out


def rejected_submissions(submissions: DataFrame) -> DataFrame:
    cols = ["event_id", "ts", "received_at", "person_id"] + FORM_COLUMNS + ["violations"]
    return check_submissions(submissions).filter(~F.col("accepted")).select(*cols).dropDuplicates(["event_id"])


def canonical_text_fields(df: DataFrame, fields: list[str]) -> DataFrame:
    """Trim text, blanks become NULL, case variants of a member become the member."""
    return df.withColumns(
        {n: canonical_member(n, FIELD_BY_NAME[n].members) for n in fields if FIELD_BY_NAME[n].is_text}
    )


def repair_fields(df: DataFrame) -> DataFrame:
    """Reseed the 18 fields the way the form does when it reloads a stored profile.

    Text is canonicalised; ``mtrans`` maps legacy aliases and falls back to its
    default; a height that is missing, NaN or outside 100-220 is reset to
    170.0 (not clamped); every other NULL takes its default. Zero and NaN in
    other fields are left for the checks to judge. Repair is idempotent.
    """
    out = canonical_text_fields(df, FORM_COLUMNS)
    mtrans = FIELD_BY_NAME["mtrans"]
    m = F.col("mtrans")
    for alias, target in MTRANS_ALIASES.items():
        m = F.when(m == F.lit(alias), F.lit(target)).otherwise(m)
    out = out.withColumn("mtrans", F.when(m.isin(list(mtrans.members)), m).otherwise(F.lit(mtrans.default)))
    height = FIELD_BY_NAME["height"]
    out = out.withColumn(
        "height",
        F.when(is_bad_number("height", height.lo, height.hi), F.lit(height.default)).otherwise(F.col("height")),
    )
    return out.withColumns(
        {
            f.name: F.coalesce(F.col(f.name), F.lit(f.default).cast(f.dtype))
            for f in FORM_FIELDS
            if f.name not in ("mtrans", "height")
        }
    )


def repaired_verdicts(submissions: DataFrame) -> DataFrame:
    """Repair, then apply the strict checks; one row per distinct event."""
    cols = ["event_id", "person_id", "ts"] + FORM_COLUMNS + ["accepted", "violations"]
    return check_submissions(repair_fields(submissions)).select(*cols).dropDuplicates(["event_id"])


def fill_defaults(df: DataFrame, zero_as_missing: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Replace missing fields by the form defaults.

    ``zero_as_missing=True`` also replaces a stored 0 in the fields the form
    reseeds (age, weight, fcvc, faf, tue, ch2o, desired_weight), which
    reproduces the form exactly but biases cohort statistics; it is off by
    default. NaN, out-of-range numbers and odd text are left unchanged.
    """
    names = fields or FORM_COLUMNS
    replacements = {}
    for n in names:
        f = FIELD_BY_NAME[n]
        c = F.col(n)
        default = F.lit(f.default).cast(f.dtype)
        if zero_as_missing and n in ZERO_AS_MISSING_FIELDS:
            c = F.when(c == F.lit(0), default).otherwise(c)
        replacements[n] = F.coalesce(c, default)
    return df.withColumns(replacements)


def complete_for_overview(df: DataFrame) -> DataFrame:
    """Rows carrying goal, desired weight, height and weight: what the overview needs."""
    return df.filter(
        F.col("goal").isNotNull()
        & F.col("desired_weight").isNotNull()
        & F.col("height").isNotNull()
        & F.col("weight").isNotNull()
    )


def clean_attributes(attributes: DataFrame) -> DataFrame:
    """The study data set cleaned for consistency and free of exact duplicate rows.

    Text is trimmed, blanks become NULL and case variants become the canonical
    member (``caec`` keeps ``no``, ``calc`` keeps ``No``); other text stays
    trimmed as it is. Numbers are untouched. Exact duplicates collapse to one
    row; a person with conflicting rows keeps each distinct row.
    """
    cleaned = canonical_text_fields(attributes.select(*ATTRIBUTE_COLUMNS), STUDY_COLUMNS)
    return cleaned.distinct()


def single_row_people(cleaned: DataFrame) -> DataFrame:
    """People with exactly one distinct cleaned row, and that row.

    A per-person aggregate (count and any row) instead of a window, so a
    person with very many rows is pre-aggregated on the map side.
    """
    fields = [c for c in cleaned.columns if c != "person_id"]
    return (
        cleaned.groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.any_value(F.struct(*fields)).alias("_row"))
        .filter(F.col("_rows") == 1)
        .select("person_id", *[F.col(f"_row.{c}").alias(c) for c in fields])
    )


def conflicting_rows(cleaned: DataFrame) -> DataFrame:
    """People with two or more distinct cleaned rows and the fields that disagree.

    A field disagrees when its distinct values (NULL counted as a value, NaN
    equal to NaN) number more than one among the person's rows.
    """
    fields = [c for c in cleaned.columns if c != "person_id"]
    # min/max/count per field instead of 16 distinct counts: no row expansion.
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in fields:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_nn_{c}")]
    per_person = cleaned.groupBy("person_id").agg(*aggs).filter(F.col("n_rows") >= 2)

    def differs(c: str) -> Column:
        some_null = F.col(f"_nn_{c}") < F.col("n_rows")
        some_value = F.col(f"_nn_{c}") > 0
        return (some_null & some_value) | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}"))

    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in fields]))
    return per_person.select("person_id", "n_rows", differing.alias("fields"))


# How numbers may be written in an untyped export, once surrounding spaces are gone.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def conform_profiles(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Project untyped rows onto their keys and the 18 typed form fields.

    A missing column becomes NULL, and so does a number whose text is empty or
    only spaces. Whole numbers are digits with an optional sign; the others may
    have a decimal point with digits on both sides. Any other spelling, or a
    whole number too large for an int, becomes NULL and its field is listed in
    ``cast_failures`` (form order), so a failed conversion can reject the row
    instead of silently passing as "not answered".
    """
    typed, failures = [], []
    for f in FORM_FIELDS:
        if f.name not in raw.columns:
            typed.append(F.lit(None).cast(f.dtype).alias(f.name))
            continue
        text = F.col(f.name).cast("string")
        if f.is_text:
            typed.append(text.alias(f.name))
            continue
        text = blank_to_null(text)
        number = F.when(text.rlike(DECIMAL_NUMBER if f.is_double else WHOLE_NUMBER), text.try_cast(f.dtype))
        typed.append(number.alias(f.name))
        failures.append(F.when(text.isNotNull() & number.isNull(), F.lit(f.name)))
    return raw.select(*keys, *typed, F.array_compact(F.array(*failures)).alias("cast_failures"))


def raw_verdicts(raw: DataFrame) -> DataFrame:
    """Convert untyped submissions, then apply the strict checks; one row per distinct event."""
    checked = check_submissions(conform_profiles(raw, ["event_id", "person_id", "ts"]))
    cols = ["event_id", "person_id", "ts", *FORM_COLUMNS, "accepted", "violations", "cast_failures"]
    return checked.select(*cols).dropDuplicates(["event_id"])
