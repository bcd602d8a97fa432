"""Uploaded CSV files of study attributes and labels: parse against a fixed schema, quarantine bad lines.

Files are read as text lines (file, line number, text) so that every line,
malformed or not, is kept and can be reported with its position; the
columns are then parsed with declared types, never inferred. Parsing is
plain column expressions, so it runs in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.schema import ATTRIBUTE_COLUMNS, ATTRIBUTES_SCHEMA, LABELS_SCHEMA
from cohortlab.session import folder_exists, read_folder, work_dir

HEADER = ",".join(ATTRIBUTE_COLUMNS)
BOM = "\ufeff"

# One field per match: a double-quoted field ("" is an escaped quote) up to a
# comma or the end, or else a run of non-commas with any quotes left in it. Each
# is preceded by a comma (one is prepended to the line). The possessive repeats
# never step back, so a field of any length parses.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DOUBLE_PATTERN = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$"
DATE_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the CSV files under ``path``: file_name, line_no (1-based), line.

    Files are read as text in ordinary splits, so one large file is spread
    over many tasks. Each line's number is its position inside its split
    plus the lines of the file's earlier splits, taken from a per-split count
    (one row per split). Lines end at LF; a CR before it stays for the parser.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    per_split = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_path", "_block").orderBy("_seq")
    numbered = raw.withColumn("_rn", F.row_number().over(within)).join(offsets, ["_path", "_block"], "inner")
    return numbered.select("file_name", (F.col("_offset") + F.col("_rn")).cast("long").alias("line_no"), "line")


def _strip_bom_and_cr(line: Column) -> Column:
    no_bom = F.when(F.startswith(line, F.lit(BOM)), F.substring(line, F.lit(2), F.length(line))).otherwise(line)
    return F.when(F.endswith(no_bom, F.lit("\r")), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(
        no_bom
    )


def _unquote(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"')) & F.endswith(field, F.lit('"')) & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _blank(c: Column) -> Column:
    return c.rlike(r"^\s*$")


def _typed(v: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """The field's value, and whether its text is a valid spelling of one."""
    typed = F.trim(v).try_cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return typed, v.rlike(DOUBLE_PATTERN)
    return typed, v.rlike(DATE_PATTERN if isinstance(dtype, T.DateType) else INTEGER_PATTERN) & typed.isNotNull()


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse CSV lines into rows of ``schema``, flagging malformed lines with a reason.

    Skipped: each file's first line, blank lines, and repeated header lines.
    A line is malformed when it has another number of fields than the schema
    or a non-empty field that is not text does not parse (the reason is
    ``field_count`` or the first failing column). Empty values are NULL; text
    is kept exactly, blank text becomes NULL. Malformed lines carry NULL in
    every typed column. The text of each line stays in ``line``.
    """
    df = lines.withColumn("_line", _strip_bom_and_cr(F.col("line")))
    header = ",".join(schema.names)
    df = df.filter((F.col("line_no") != 1) & ~_blank(F.col("_line")) & (F.col("_line") != F.lit(header)))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("_line")), F.lit(FIELD_PATTERN), 1)
    df = df.withColumn("_fields", F.transform(raw, _unquote))

    values: dict[str, Column] = {}
    failures: list[Column] = []
    for i, field in enumerate(schema):
        v = F.try_element_at("_fields", F.lit(i + 1))
        if isinstance(field.dataType, T.StringType):
            values[field.name] = F.when(~_blank(v), v)
            continue
        typed, ok = _typed(v, field.dataType)
        values[field.name] = F.when(~_blank(v), typed)
        failures.append(F.when(~_blank(v) & ~ok, F.lit(field.name)))

    first_failure = F.try_element_at(F.array_compact(F.array(*failures)), F.lit(1))
    count_ok = F.size("_fields") == F.lit(len(schema))
    df = df.withColumn("reason", F.when(count_ok, first_failure).otherwise(F.lit("field_count")))
    malformed = F.col("reason").isNotNull()
    return df.select(
        "file_name",
        "line_no",
        malformed.alias("malformed"),
        "reason",
        *[F.when(~malformed, values[f.name]).cast(f.dataType).alias(f.name) for f in schema],
        "line",
    )


def parse_attribute_lines(lines: DataFrame) -> DataFrame:
    """Lines of study attribute files as typed rows; see ``parse_lines``."""
    return parse_lines(lines, ATTRIBUTES_SCHEMA)


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Lines of obesity-level label files as typed rows; see ``parse_lines``."""
    return parse_lines(lines, LABELS_SCHEMA)


def write_ingest(parsed: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write good rows as a typed table and malformed lines, with their text, to a quarantine folder.

    Both are partitioned by file and written with dynamic partition
    overwrite, so an upload replaces what earlier uploads of the same files
    left. That overwrite passes over files without rows. Where a file has none
    now but had some before, one row without a line number takes their place;
    ``read_ingested`` leaves it out.
    """
    good = parsed.filter(~F.col("malformed")).drop("malformed", "reason", "line")
    bad = parsed.filter("malformed").select("file_name", "line_no", "reason", "line")
    files = parsed.select("file_name").distinct()
    for df, path in ((good, good_path), (bad, quarantine_path)):
        if folder_exists(parsed.sparkSession, path):
            stored = read_folder(parsed.sparkSession, path, df.schema).select("file_name").distinct()
            emptied = files.join(stored, "file_name", "left_semi").join(df, "file_name", "left_anti")
            # read to the end before the folder that it comes from is written
            work_dir(parsed.sparkSession)
            df = df.unionByName(emptied.checkpoint(), allowMissingColumns=True)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)


def read_ingested(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows that ``write_ingest`` left in one of its two folders: good rows of ``schema``, or else quarantined lines."""
    columns = schema.fields if schema else [T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())]
    place = [T.StructField("line_no", T.LongType()), *columns, T.StructField("file_name", T.StringType())]
    return read_folder(spark, path, T.StructType(place)).filter(F.col("line_no").isNotNull())
