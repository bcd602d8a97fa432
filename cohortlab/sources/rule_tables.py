"""The rule tables that decide what people are told: stored, versioned data that users can edit.

There is one table each for BMI bands (``band``), stress tiers (``tier``) and advice (``advice``). Until a table is
published, its default rules hold. An edit is checked and then stored as a new version; earlier versions stay. The setting
``cohortlab.rules.dir`` names the folder that holds the tables; sessions without it use the defaults.
"""

from __future__ import annotations

import os
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cohortlab.functions.columns import BMI_BANDS, STRESS_TIERS
from cohortlab.operators.advice import RULES, metric_values
from cohortlab.session import hadoop_path

DEFAULT_RULES = {"band": BMI_BANDS, "tier": STRESS_TIERS, "advice": RULES}
_RANGES = "label STRING, lo DOUBLE, hi DOUBLE"
RULE_SCHEMAS = {"band": _RANGES, "tier": _RANGES, "advice": "rule_id INT, metric STRING, lo DOUBLE, hi DOUBLE, priority INT, advice STRING"}
MOST_RULES = 1000  # rules are written by hand and become part of each query


def checked_rules(kind: str, rules: list[tuple] | tuple[tuple, ...]) -> tuple[tuple, ...]:
    """The rules of a table in order, or a ``ValueError`` that names the rows at fault.

    Bands and tiers must cover all numbers once: from an open start to an open
    end, each row beginning where the one before it ends. Advice may overlap,
    but needs known metrics and different ids.
    """
    if not 0 < len(rules) <= MOST_RULES:
        raise ValueError(f"{kind}: a rule table has 1 to {MOST_RULES} rows, not {len(rules)}")
    if kind == "advice":
        unknown = [rule for rule in rules if rule[1] not in metric_values()]
        if unknown or len({rule[0] for rule in rules}) < len(rules):
            raise ValueError(f"advice: unknown metric in {unknown}" if unknown else "advice: two rules have the same id")
        return tuple(sorted(rules))
    ordered = sorted(rules, key=lambda row: (row[1] is not None, row[1] or 0.0))
    for row in ordered:
        if row[0] is None or (None not in row[1:] and not row[1] < row[2]):
            raise ValueError(f"{kind}: {row} has no label or holds no number")
    if ordered[0][1] is not None or ordered[-1][2] is not None:
        raise ValueError(f"{kind}: gap below {ordered[0]} or above {ordered[-1]}")
    for row, following in pairwise(ordered):
        if row[2] != following[1]:
            overlap = None in (row[2], following[1]) or row[2] > following[1]
            raise ValueError(f"{kind}: {'overlap' if overlap else 'gap'} between {row} and {following}")
    return tuple(ordered)


def _versions(spark: SparkSession, kind: str) -> list[int]:
    """Versions that were written in full."""
    top = spark.conf.get("cohortlab.rules.dir", None)
    if not top:
        return []
    fs, done = hadoop_path(spark, os.path.join(top, kind, "version=*", "_SUCCESS"))
    return sorted(int(found.getPath().getParent().getName().removeprefix("version=")) for found in fs.globStatus(done) or [])


def _version_folder(spark: SparkSession, kind: str, version: int) -> str:
    return os.path.join(spark.conf.get("cohortlab.rules.dir"), kind, f"version={version}")


def current_rules(spark: SparkSession, kind: str) -> tuple[tuple, ...]:
    """The rules in force: those of the newest published version, or the defaults."""
    versions = _versions(spark, kind)
    if not versions:
        return DEFAULT_RULES[kind]
    stored = spark.read.schema(RULE_SCHEMAS[kind]).parquet(_version_folder(spark, kind, versions[-1]))
    return checked_rules(kind, [tuple(row) for row in stored.limit(MOST_RULES + 1).collect()])


def rule_table(spark: SparkSession, kind: str) -> DataFrame:
    """The rules in force as a table, to be edited and published again."""
    return spark.createDataFrame([_typed(kind, rule) for rule in current_rules(spark, kind)], RULE_SCHEMAS[kind])


def publish_rules(spark: SparkSession, kind: str, edited: DataFrame) -> int:
    """Check an edited rule table and put it into force as a new version, whose number is returned."""
    if not spark.conf.get("cohortlab.rules.dir", None):
        raise ValueError("set cohortlab.rules.dir to the folder that holds the rule tables")
    columns = [part.split()[0] for part in RULE_SCHEMAS[kind].split(", ")]
    rules = checked_rules(kind, [tuple(row) for row in edited.select(columns).limit(MOST_RULES + 1).collect()])
    version = max(_versions(spark, kind), default=0) + 1
    table = spark.createDataFrame([_typed(kind, rule) for rule in rules], RULE_SCHEMAS[kind])
    table.coalesce(1).write.mode("errorifexists").parquet(_version_folder(spark, kind, version))
    return version


def _typed(kind: str, rule: tuple) -> tuple:
    """Bounds as doubles, which the default tiers write as whole numbers."""
    at = 2 if kind == "advice" else 1
    return (*rule[:at], *[None if bound is None else float(bound) for bound in rule[at : at + 2]], *rule[at + 2 :])
