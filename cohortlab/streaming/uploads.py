"""The labelled study table, kept current as attribute and label files are uploaded.

What is known of a person is the smallest and the largest of their distinct attribute rows and their latest label. New
lines only widen that, so files can come in any order and again, and each batch is merged with the stored state of the
people it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.operators.intake import clean_attributes
from cohortlab.schema import ATTRIBUTES_SCHEMA, STUDY_COLUMNS
from cohortlab.session import read_folder
from cohortlab.sources.csv_ingest import parse_attribute_lines, parse_label_lines
from cohortlab.streaming.sinks import latest_per_key, write_batch, write_keyed

PARSERS = {"attributes": parse_attribute_lines, "labels": parse_label_lines}
_ROW = ", ".join(f"{field.name}: {field.dataType.simpleString()}" for field in ATTRIBUTES_SCHEMA if field.name in STUDY_COLUMNS)
STATE_SCHEMA = f"person_id BIGINT, least STRUCT<{_ROW}>, most STRUCT<{_ROW}>, label STRUCT<recorded_on: DATE, obesity_level: INT>"
QUARANTINE_SCHEMA = "kind STRING, file_name STRING, line_no BIGINT, reason STRING, line STRING"


def _known(attributes: DataFrame, labels: DataFrame) -> DataFrame:
    """What parsed rows say about people, in the columns of the state."""
    cleaned = clean_attributes(attributes.where("person_id IS NOT NULL"))
    row = F.struct(*STUDY_COLUMNS)
    rows = cleaned.select("person_id", row.alias("least"), row.alias("most"))
    filled = labels.dropna(subset=["person_id", "obesity_level", "recorded_on"])
    return rows.unionByName(filled.select("person_id", F.struct("recorded_on", "obesity_level").alias("label")), allowMissingColumns=True)


def start_study_uploads(attribute_lines: DataFrame, label_lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge uploaded lines into the study table under ``sink``, and put each malformed line into its quarantine once.

    A file that is uploaded again adds nothing. Rows of an earlier upload are not taken back by a corrected file.
    """
    lines = attribute_lines.withColumn("kind", F.lit("attributes")).unionByName(label_lines.withColumn("kind", F.lit("labels")))
    people, quarantine = os.path.join(sink, "people"), os.path.join(sink, "quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = {kind: parse(batch.where(F.col("kind") == kind)) for kind, parse in PARSERS.items()}
        bad = [rows.where("malformed").select(F.lit(kind).alias("kind"), "file_name", "line_no", "reason", "line") for kind, rows in parsed.items()]
        place = ["kind", "file_name", "line_no"]
        stored = read_folder(spark, quarantine, f"{QUARANTINE_SCHEMA}, batch BIGINT").where(F.col("batch") < batch_id)
        write_batch(bad[0].union(bad[1]).dropDuplicates(place).join(stored, place, "left_anti"), quarantine, batch_id)

        new = _known(*[rows.where("NOT malformed") for rows in parsed.values()])
        before = latest_per_key(spark, people, ["person_id"], STATE_SCHEMA, batch_id - 1).join(new, "person_id", "left_semi")
        merged = new.unionByName(before).groupBy("person_id").agg(F.min("least").alias("least"), F.max("most").alias("most"), F.max("label").alias("label"))
        write_keyed(merged, people, batch_id, ["person_id"])

    writer = lines.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_study(spark: SparkSession, sink: str) -> DataFrame:
    """People with a label and one distinct attribute row, with both."""
    people = latest_per_key(spark, os.path.join(sink, "people"), ["person_id"], STATE_SCHEMA)
    return people.where("least = most AND label IS NOT NULL").select("person_id", "least.*", "label.obesity_level", "label.recorded_on")


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    """Malformed lines with their kind of file, place and reason."""
    return read_folder(spark, os.path.join(sink, "quarantine"), QUARANTINE_SCHEMA)
