"""Column-level functions: body metrics, bands, text canonicalisation, UTC calendar."""

from cohortlab.functions.columns import (
    BMI_BANDS,
    STRESS_TIERS,
    bmi,
    bmi_band,
    canonical_member,
    one_decimal,
    stress_tier,
    utc_date,
    utc_hour,
    utc_month,
    utc_week_monday,
)

__all__ = [
    "BMI_BANDS",
    "STRESS_TIERS",
    "bmi",
    "bmi_band",
    "canonical_member",
    "one_decimal",
    "stress_tier",
    "utc_date",
    "utc_hour",
    "utc_month",
    "utc_week_monday",
]
