"""Whom a change of the rule tables affects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import band_of, bmi
from cohortlab.operators.advice import advice_list


def with_start(ranges: tuple[tuple, ...], label: str, start: float) -> tuple[tuple, ...]:
    """Bands or tiers in which ``label`` begins at ``start``, where the range below it then ends."""
    old = next(lo for name, lo, _ in ranges if name == label)
    if old is None:
        raise ValueError(f"{label} has an open start")
    return tuple((name, start if lo == old else lo, start if hi == old else hi) for name, lo, hi in ranges)


def with_bounds(rules: tuple[tuple, ...], rule_id: int, lo: float | None, hi: float | None) -> tuple[tuple, ...]:
    """Advice rules in which ``rule_id`` matches from ``lo`` to below ``hi``."""
    return tuple((*rule[:2], lo, hi, *rule[4:]) if rule[0] == rule_id else rule for rule in rules)


def rule_changes(profiles: DataFrame, responses: DataFrame, stored: dict, edited: dict) -> DataFrame:
    """One row per person and kind of rule whose result differs between two sets of rule tables.

    ``profiles`` are current profiles, ``responses`` latest survey responses.
    Every result comes from the person's own row, so nothing is shuffled.
    """

    def told(rules: tuple) -> Column:
        advice = advice_list(rules)
        return F.when(F.size(advice) > 0, F.array_join(advice, ","))

    results = {
        "band": lambda rules: band_of(bmi("weight", "height"), rules, F.col("age")),
        "advice": told,
        "tier": lambda rules: band_of(F.col("latest_stress"), rules),
    }

    def compared(people: DataFrame, *kinds: str) -> DataFrame:
        rows = [F.struct(F.lit(k).alias("kind"), results[k](stored[k]).alias("before"), results[k](edited[k]).alias("after")) for k in kinds]
        return people.select("person_id", F.inline(F.array(*rows)))

    both = compared(profiles, "band", "advice").union(compared(responses, "tier"))
    return both.where(~F.col("before").eqNullSafe(F.col("after")))
