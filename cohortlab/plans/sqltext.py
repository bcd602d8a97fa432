"""Building blocks for the reference SQL kept beside each job.

Each job module keeps a plain SQL statement (DuckDB dialect, over the stored
tables registered as views under their own names) that states what the job
returns; the tests run both and compare. These helpers spell the shared CTEs
once, from the same form declaration the Spark code uses.
"""

from __future__ import annotations

from cohortlab.schema import ATTRIBUTE_COLUMNS, FIELD_BY_NAME, FORM_COLUMNS, STUDY_COLUMNS


def canon(name: str) -> str:
    f = FIELD_BY_NAME[name]
    t = f"nullif(trim({name}), '')"
    cases = " ".join(f"WHEN '{m.lower()}' THEN '{m}'" for m in f.members)
    return f"CASE lower({t}) {cases} ELSE {t} END"


def bad(name: str, prefix: str = "") -> str:
    f = FIELD_BY_NAME[name]
    c = f"{prefix}{name}"
    if f.is_text:
        members = ", ".join(f"'{m}'" for m in f.members)
        return f"({c} IS NULL OR {c} NOT IN ({members}))"
    nan = f" OR isnan({c})" if f.is_double else ""
    return f"({c} IS NULL{nan} OR {c} < {f.lo} OR {c} > {f.hi})"


def violations(prefix: str = "") -> str:
    items = ", ".join(f"CASE WHEN {bad(n, prefix)} THEN '{n}' END" for n in FORM_COLUMNS)
    return f"[x FOR x IN [{items}] IF x IS NOT NULL]"


def in_range(name: str) -> str:
    f = FIELD_BY_NAME[name]
    nan = f" AND NOT isnan({name})" if f.is_double else ""
    return f"({name} IS NOT NULL{nan} AND {name} BETWEEN {f.lo} AND {f.hi})"


def bmi(weight: str = "weight", height: str = "height") -> str:
    return f"(CASE WHEN {height} = 0 THEN NULL ELSE {weight} / (({height} / 100.0) * ({height} / 100.0)) END)"


def band(bmi_expr: str, age: str | None = "age") -> str:
    b = bmi_expr
    case = (
        f"CASE WHEN {b} < 18.5 THEN 'underweight' WHEN {b} < 25 THEN 'normal' WHEN {b} < 30 THEN 'overweight' "
        f"WHEN {b} < 35 THEN 'obese_1' WHEN {b} < 40 THEN 'obese_2' WHEN {b} >= 40 THEN 'obese_3' END"
    )
    if age is None:
        return f"({case})"
    return f"(CASE WHEN {age} >= 18 THEN {case} END)"


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


CLEANED_CTE = (
    "cleaned AS (SELECT DISTINCT person_id, "
    + ", ".join(canon(c) + f" AS {c}" if FIELD_BY_NAME[c].is_text else c for c in STUDY_COLUMNS)
    + " FROM attributes)"
)

SINGLE_CTE = (
    "single AS (SELECT * FROM cleaned WHERE person_id IN "
    "(SELECT person_id FROM cleaned GROUP BY person_id HAVING count(*) = 1))"
)

LABELS_CTE = (
    "labels AS (SELECT person_id, arg_max(obesity_level, (recorded_at, obesity_level)) AS obesity_level "
    "FROM outcomes WHERE obesity_level IS NOT NULL GROUP BY person_id)"
)

LABELLED_CTE = (
    "labelled AS (SELECT s.*, l.obesity_level FROM single s JOIN labels l USING (person_id))"
)

# cleaned -> single -> labels -> labelled
LABELLED_CTES = ",\n".join([CLEANED_CTE, SINGLE_CTE, LABELS_CTE, LABELLED_CTE])

EVENTS_CTE = "events AS (SELECT DISTINCT * FROM submissions)"

VERDICTS_CTE = (
    f"verdicts AS (SELECT *, {violations()} AS violations, len({violations()}) = 0 AS accepted FROM events)"
)

ACCEPTED_CTE = "accepted AS (SELECT * FROM verdicts WHERE accepted)"

_FORM = ", ".join(FORM_COLUMNS)

CURRENT_CTE = (
    "current AS (SELECT person_id, "
    "arg_max(struct_pack(event_id, ts, " + _FORM + "), (ts, event_id)) AS r, count(*) AS n_accepted "
    "FROM accepted GROUP BY person_id)"
)

CURRENT_FLAT_CTE = (
    "current_profiles AS (SELECT person_id, r.event_id AS event_id, r.ts AS ts, n_accepted, "
    + ", ".join(f"r.{c} AS {c}" for c in FORM_COLUMNS)
    + " FROM current)"
)

# events -> verdicts -> accepted -> current -> current_profiles
CURRENT_CTES = ",\n".join([EVENTS_CTE, VERDICTS_CTE, ACCEPTED_CTE, CURRENT_CTE, CURRENT_FLAT_CTE])

ATTRIBUTE_SELECT = ", ".join(ATTRIBUTE_COLUMNS)
