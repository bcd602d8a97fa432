"""Jobs that take data in: uploaded CSV files and ad hoc SQL questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.cohorts import study_table
from cohortlab.operators.intake import raw_verdicts
from cohortlab.plans import sqltext as q
from cohortlab.schema import ATTRIBUTE_COLUMNS, ATTRIBUTES_SCHEMA, FIELD_BY_NAME, FORM_COLUMNS, FORM_FIELDS, LABELS_SCHEMA
from cohortlab.session import read_folder
from cohortlab.sources import csv_ingest
from cohortlab.sources.sql_explore import run_question
from cohortlab.sources.tables import read_table


# The same fields in DuckDB's regex dialect, which needs no possessive repeats.
FIELD_PATTERN_SQL = r',("(?:[^"]|"")*"|[^,]*)'


def attribute_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded CSV line parsed against the 17-column schema, malformed ones with a reason."""
    return csv_ingest.parse_attribute_lines(read_table(spark, root, "attribute_csv")).drop("line")


def ingest_attribute_lines(spark: SparkSession, root: str, good_path: str, quarantine_path: str) -> None:
    """Write the stored CSV lines' good rows and quarantined lines (idempotent per file)."""
    lines = read_table(spark, root, "attribute_csv")
    csv_ingest.write_ingest(csv_ingest.parse_attribute_lines(lines), good_path, quarantine_path)


def ingest_attribute_files(spark: SparkSession, csv_path: str, good_path: str, quarantine_path: str) -> None:
    """Read raw CSV files from ``csv_path``, then write good rows and quarantined lines."""
    lines = csv_ingest.read_csv_lines(spark, csv_path)
    csv_ingest.write_ingest(csv_ingest.parse_attribute_lines(lines), good_path, quarantine_path)


def study_files_load(spark: SparkSession, root: str) -> DataFrame:
    """One clean, labelled row per person from the uploaded attribute and label files."""
    attributes = csv_ingest.parse_attribute_lines(read_table(spark, root, "attribute_csv"))
    labels = csv_ingest.parse_label_lines(read_table(spark, root, "outcome_csv"))
    return study_table(attributes.filter(~F.col("malformed")), labels.filter(~F.col("malformed")))


def load_study_files(spark: SparkSession, attribute_lines: DataFrame, label_lines: DataFrame, folder: str) -> DataFrame:
    """Add uploaded lines to the stored files under ``folder`` and rebuild the labelled study table there.

    The good rows and the quarantined lines of each kind of file are kept by
    file, so that loading a file again replaces its rows.
    """
    good = []
    for kind, parsed, schema in (
        ("attributes", csv_ingest.parse_attribute_lines(attribute_lines), ATTRIBUTES_SCHEMA),
        ("labels", csv_ingest.parse_label_lines(label_lines), LABELS_SCHEMA),
    ):
        csv_ingest.write_ingest(parsed, f"{folder}/{kind}", f"{folder}/{kind}_quarantine")
        good.append(csv_ingest.read_ingested(spark, f"{folder}/{kind}", schema))
    study = study_table(*good)
    study.write.mode("overwrite").parquet(f"{folder}/study")
    return read_folder(spark, f"{folder}/study", study.schema)


def raw_submission_intake(spark: SparkSession, root: str) -> DataFrame:
    """Untyped form submissions converted and checked, with what failed."""
    return raw_verdicts(read_table(spark, root, "raw_submissions"))


# An example analyst question: label mix per gender among labelled study people of an age range,
# and how many of them also use the app.
LEVELS_BY_GENDER_QUESTION = """
WITH labels AS (
  SELECT person_id, max_by(obesity_level, struct(recorded_at, obesity_level)) AS obesity_level
  FROM outcomes WHERE obesity_level IS NOT NULL GROUP BY person_id),
study AS (
  SELECT DISTINCT person_id, initcap(trim(gender)) AS gender FROM attributes
  WHERE age BETWEEN :min_age AND :max_age),
app AS (SELECT DISTINCT person_id FROM submissions)
SELECT s.gender, l.obesity_level, count(*) AS people, count(a.person_id) AS app_users
FROM study s JOIN labels l ON s.person_id = l.person_id LEFT JOIN app a ON a.person_id = s.person_id
GROUP BY s.gender, l.obesity_level
"""


def sql_explore(spark: SparkSession, root: str, sql: str = LEVELS_BY_GENDER_QUESTION, args: dict | None = None) -> DataFrame:
    """Run an analyst's parameterised SQL question over the attributes, outcomes and submissions tables."""
    tables = {t: read_table(spark, root, t) for t in ("attributes", "outcomes", "submissions")}
    return run_question(spark, sql, tables, args if args is not None else {"min_age": 18, "max_age": 90})


def _field_sql(i: int, name: str) -> tuple[str, str | None]:
    v = f"fields[{i + 1}]"
    blank = f"regexp_matches({v}, '^\\s*$')"
    f = FIELD_BY_NAME.get(name)
    if f is not None and f.is_text:
        return f"CASE WHEN NOT {blank} THEN {v} END", None
    if f is None or not f.is_double:
        t = "BIGINT" if name == "person_id" else "INTEGER"
        typed = f"TRY_CAST(trim({v}) AS {t})"
        ok = f"(regexp_matches({v}, '{csv_ingest.INTEGER_PATTERN}') AND {typed} IS NOT NULL)"
    else:
        typed = f"TRY_CAST(trim({v}) AS DOUBLE)"
        ok = f"regexp_matches({v}, '{csv_ingest.DOUBLE_PATTERN}')"
    return f"CASE WHEN NOT {blank} THEN {typed} END", f"CASE WHEN NOT {blank} AND NOT {ok} THEN '{name}' END"


def _ingest_sql() -> str:
    parts = [_field_sql(i, c) for i, c in enumerate(ATTRIBUTE_COLUMNS)]
    failures = ", ".join(fail for _, fail in parts if fail)
    typed = ",\n  ".join(f"CASE WHEN reason IS NULL THEN {expr} END AS {c}" for (expr, _), c in zip(parts, ATTRIBUTE_COLUMNS))
    unquote = (
        "CASE WHEN starts_with(x, '\"') AND ends_with(x, '\"') AND length(x) >= 2 "
        "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') ELSE x END"
    )
    return f"""
WITH a AS (SELECT file_name, line_no,
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1 FROM attribute_csv),
b AS (SELECT file_name, line_no, CASE WHEN ends_with(l1, chr(13)) THEN substr(l1, 1, length(l1) - 1) ELSE l1 END AS l
      FROM a),
c AS (SELECT file_name, line_no,
      [{unquote} FOR x IN regexp_extract_all(',' || l, '{FIELD_PATTERN_SQL}', 1)] AS fields
      FROM b WHERE line_no <> 1 AND NOT regexp_matches(l, '^\\s*$') AND l <> '{csv_ingest.HEADER}'),
d AS (SELECT *, CASE WHEN len(fields) <> {len(ATTRIBUTE_COLUMNS)} THEN 'field_count'
                     ELSE [y FOR y IN [{failures}] IF y IS NOT NULL][1] END AS reason FROM c)
SELECT file_name, line_no, reason IS NOT NULL AS malformed, reason,
  {typed}
FROM d
"""


ATTRIBUTE_CSV_INGEST_SQL = _ingest_sql()

STUDY_FILES_LOAD_SQL = f"""
WITH ingested AS ({ATTRIBUTE_CSV_INGEST_SQL}),
attributes AS (SELECT * FROM ingested WHERE NOT malformed AND person_id IS NOT NULL),
{q.CLEANED_CTE}, {q.SINGLE_CTE},
label_fields AS (SELECT [trim(replace(x, '"', '')) FOR x IN string_split(rtrim(ltrim(line, chr(65279)), chr(13)), ',')] AS v
                 FROM outcome_csv WHERE line_no <> 1),
label_rows AS (SELECT TRY_CAST(v[1] AS BIGINT) AS person_id, TRY_CAST(v[3] AS DATE) AS recorded_on,
               CASE WHEN regexp_full_match(v[2], '[+-]?[0-9]+') THEN TRY_CAST(v[2] AS INTEGER) END AS obesity_level
               FROM label_fields WHERE len(v) = 3),
current_level AS (SELECT person_id, max((recorded_on, obesity_level)) AS l FROM label_rows
                  WHERE person_id IS NOT NULL AND recorded_on IS NOT NULL AND obesity_level IS NOT NULL GROUP BY person_id)
SELECT single.*, l[2] AS obesity_level, l[1] AS recorded_on FROM single JOIN current_level USING (person_id)
"""


def _number_sql(f) -> str:
    t = f"trim({f.name})"
    pattern, kind = (r"[+-]?[0-9]+(\.[0-9]+)?", "DOUBLE") if f.is_double else ("[+-]?[0-9]+", "INTEGER")
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS {kind}) END"


_NUMBERS = [f for f in FORM_FIELDS if not f.is_text]

RAW_SUBMISSION_INTAKE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM raw_submissions),
c AS (SELECT event_id, person_id, ts,
      {", ".join(f.name if f.is_text else f"{_number_sql(f)} AS {f.name}" for f in FORM_FIELDS)},
      [x FOR x IN [{", ".join(f"CASE WHEN trim({f.name}) <> '' AND ({_number_sql(f)}) IS NULL THEN '{f.name}' END" for f in _NUMBERS)}]
       IF x IS NOT NULL] AS cast_failures FROM e),
v AS (SELECT *, {q.violations()} AS violations FROM c)
SELECT event_id, person_id, ts, {", ".join(FORM_COLUMNS)}, len(violations) = 0 AS accepted, violations, cast_failures FROM v
"""
