"""Habit advice from a rule table, matched inside each profile row.

Rules are few and fixed in size, so they are applied as a literal array of
conditions per row: matching, ranking and the top-k cut need no join and no
shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import bmi

# Advice rules: rule_id, metric, lo (inclusive, None = open), hi (exclusive, None = open), priority, advice.
RULES: tuple[tuple[int, str, float | None, float | None, int, str], ...] = (
    (1, "bmi", 30.0, None, 1, "review_weight"),
    (2, "faf", None, 2.0, 2, "more_activity"),
    (3, "fcvc", None, 3.0, 3, "more_vegetables"),
    (4, "ch2o", None, 1.5, 3, "more_water"),
    (5, "tue", 8.0, None, 4, "less_screen_time"),
    (6, "smoke", 1.0, None, 1, "stop_smoking"),
)
TOP_K = 3


def metric_values() -> dict[str, Column]:
    """The values rules test; smoke reads yes = 1, no = 0."""
    return {
        "bmi": bmi("weight", "height"),
        "faf": F.col("faf").cast("double"),
        "fcvc": F.col("fcvc").cast("double"),
        "ch2o": F.col("ch2o"),
        "tue": F.col("tue").cast("double"),
        "smoke": F.when(F.col("smoke") == "yes", F.lit(1.0)).when(F.col("smoke") == "no", F.lit(0.0)),
    }


def matched_advice(rules=RULES, k: int = TOP_K) -> Column:
    """Array of the first ``k`` matching rules by (priority, rule_id), as structs."""
    values = metric_values()
    items = []
    for rule_id, metric, lo, hi, priority, advice in rules:
        v = values[metric]
        hit = v.isNotNull()
        if lo is not None:
            hit = hit & (v >= F.lit(lo))
        if hi is not None:
            hit = hit & (v < F.lit(hi))
        items.append(
            F.struct(
                F.lit(priority).alias("priority"),
                F.lit(rule_id).alias("rule_id"),
                F.lit(advice).alias("advice"),
                F.coalesce(hit, F.lit(False)).alias("hit"),
            )
        )
    hits = F.filter(F.array(*items), lambda s: s["hit"])
    return F.slice(F.sort_array(hits), 1, k)


def recommendations(profiles: DataFrame, rules=RULES, k: int = TOP_K) -> DataFrame:
    """One row per person and matching rule among the person's top ``k``, ranked 1..k."""
    top = profiles.select("person_id", matched_advice(rules, k).alias("top"))
    return top.select("person_id", F.posexplode("top").alias("pos", "r")).select(
        "person_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.rule_id").cast("int").alias("rule_id"),
        F.col("r.advice").alias("advice"),
    )


def advice_list(rules=RULES, k: int = TOP_K) -> Column:
    """The advice strings of the top ``k`` matches in rank order (empty when none)."""
    return F.transform(matched_advice(rules, k), lambda s: s["advice"])


# What following a rule's advice changes in the profile. Reviewing one's weight is no habit.
HABIT_CHANGES = {2: ("faf", 2), 3: ("fcvc", 3), 4: ("ch2o", 1.5), 5: ("tue", 7), 6: ("smoke", "no")}


def habit_variants(profiles: DataFrame, changes=HABIT_CHANGES) -> DataFrame:
    """Each profile once per matching rule, with the one field changed that the rule's advice is about."""
    rules = tuple(r for r in RULES if r[0] in changes)
    offered = profiles.select("*", F.explode(matched_advice(rules, len(rules))).alias("rule"))
    changed = {
        field: F.when(F.col("rule.rule_id") == rule_id, F.lit(value)).otherwise(F.col(field))
        for rule_id, (field, value) in changes.items()
    }
    return offered.withColumns(changed | {"rule_id": F.col("rule.rule_id"), "advice": F.col("rule.advice")}).drop("rule")
