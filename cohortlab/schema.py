"""The profile form, declared once.

Every rule about a profile field (its Spark type, its valid range or value
set, and the value the form falls back to) lives in ``FORM_FIELDS``. Schemas,
validation, repair and default filling are all derived from this table, so a
change to the form is a change to one line here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    default: object
    lo: float | None = None
    hi: float | None = None
    members: tuple[str, ...] | None = None

    @property
    def is_text(self) -> bool:
        return self.members is not None

    @property
    def is_double(self) -> bool:
        return isinstance(self.dtype, T.DoubleType)


STRING = T.StringType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()

YES_NO = ("yes", "no")

# The 18 form fields in form order: type, default, inclusive range or value set.
FORM_FIELDS: tuple[Field, ...] = (
    Field("gender", STRING, "Male", members=("Male", "Female")),
    Field("age", INT, 25, lo=10, hi=90),
    Field("height", DOUBLE, 170.0, lo=100.0, hi=220.0),
    Field("weight", DOUBLE, 70.0, lo=30.0, hi=200.0),
    Field("family_history_with_overweight", STRING, "yes", members=YES_NO),
    Field("favc", STRING, "yes", members=YES_NO),
    Field("fcvc", INT, 2, lo=0, hi=7),
    Field("ncp", INT, 3, lo=1, hi=5),
    Field("caec", STRING, "Sometimes", members=("Always", "Frequently", "Sometimes", "no")),
    Field("smoke", STRING, "no", members=YES_NO),
    Field("ch2o", DOUBLE, 2.0, lo=0.5, hi=5.0),
    Field("scc", STRING, "no", members=YES_NO),
    Field("faf", INT, 2, lo=0, hi=7),
    Field("tue", INT, 3, lo=0, hi=12),
    Field("calc", STRING, "No", members=("No", "Sometimes", "Frequently")),
    Field("mtrans", STRING, "Public_Transportation",
          members=("Walking", "Bike", "Public_Transportation", "Car", "Motorbike")),
    Field("goal", STRING, "Lose Weight", members=("Lose Weight", "Maintain Weight", "Gain Muscle")),
    Field("desired_weight", DOUBLE, 65.0, lo=30.0, hi=200.0),
)

FIELD_BY_NAME = {f.name: f for f in FORM_FIELDS}
FORM_COLUMNS = [f.name for f in FORM_FIELDS]

# The study data set carries the first 16 form fields (no goal, no desired weight).
STUDY_COLUMNS = FORM_COLUMNS[:16]
ATTRIBUTE_COLUMNS = ["person_id"] + STUDY_COLUMNS

# Legacy spellings the form maps onto a member of the value set.
MTRANS_ALIASES = {"Public": "Public_Transportation"}

# Fields whose stored 0 the form treats as "not answered" when reseeding itself.
ZERO_AS_MISSING_FIELDS = ("age", "weight", "fcvc", "faf", "tue", "ch2o", "desired_weight")


def struct_type(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, FIELD_BY_NAME[c].dtype, True) for c in columns])


TS = T.TimestampType()
LONG = T.LongType()
BOOL = T.BooleanType()

SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", LONG, True),
        T.StructField("ts", TS, True),
        T.StructField("received_at", TS, True),
        T.StructField("person_id", LONG, True),
    ]
    + list(struct_type(FORM_COLUMNS).fields)
)

ATTRIBUTES_SCHEMA = T.StructType([T.StructField("person_id", LONG, True)] + list(struct_type(STUDY_COLUMNS).fields))

# Uploaded label files: the level of a person on a day.
LABELS_SCHEMA = T.StructType(
    [
        T.StructField("person_id", LONG, True),
        T.StructField("obesity_level", INT, True),
        T.StructField("recorded_on", T.DateType(), True),
    ]
)

# The form as exported without types: every field is text.
RAW_SUBMISSIONS_SCHEMA = T.StructType(
    [T.StructField("event_id", LONG, True), T.StructField("ts", TS, True), T.StructField("person_id", LONG, True)]
    + [T.StructField(c, STRING, True) for c in FORM_COLUMNS]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", STRING, True),
        T.StructField("line_no", LONG, True),
        T.StructField("line", STRING, True),
    ]
)

CHECKINS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", LONG, True),
        T.StructField("ts", TS, True),
        T.StructField("received_at", TS, True),
        T.StructField("person_id", LONG, True),
        T.StructField("track", STRING, True),
        T.StructField("plan_day", INT, True),
        T.StructField("done", BOOL, True),
    ]
)

TIP_CLICKS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", LONG, True),
        T.StructField("ts", TS, True),
        T.StructField("person_id", LONG, True),
    ]
)

# Declared schemas of the stored tables; readers use these instead of inferring.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "submissions": SUBMISSIONS_SCHEMA,
    "attributes": ATTRIBUTES_SCHEMA,
    "checkins": CHECKINS_SCHEMA,
    "tip_clicks": TIP_CLICKS_SCHEMA,
    "raw_submissions": RAW_SUBMISSIONS_SCHEMA,
    "attribute_csv": CSV_LINES_SCHEMA,
    "outcome_csv": CSV_LINES_SCHEMA,
    "outcomes": T.StructType(
        [
            T.StructField("person_id", LONG, True),
            T.StructField("obesity_level", INT, True),
            T.StructField("recorded_at", TS, True),
        ]
    ),
    "preferences": T.StructType(
        [
            T.StructField("person_id", LONG, True),
            T.StructField("diet", STRING, True),
            T.StructField("exclusions", STRING, True),
            T.StructField("kcal_target", INT, True),
            T.StructField("protein_target_g", INT, True),
            T.StructField("updated_at", TS, True),
        ]
    ),
    "recipes": T.StructType(
        [
            T.StructField("recipe_id", LONG, True),
            T.StructField("recipe_name", STRING, True),
            T.StructField("slot", STRING, True),
            T.StructField("diet", STRING, True),
            T.StructField("protein_g", DOUBLE, True),
            T.StructField("carbs_g", DOUBLE, True),
            T.StructField("fat_g", DOUBLE, True),
        ]
    ),
    "recipe_ingredients": T.StructType(
        [
            T.StructField("recipe_id", LONG, True),
            T.StructField("ingredient", STRING, True),
            T.StructField("quantity", DOUBLE, True),
            T.StructField("unit", STRING, True),
        ]
    ),
    "wellness": T.StructType(
        [
            T.StructField("response_id", LONG, True),
            T.StructField("person_id", LONG, True),
            T.StructField("ts", TS, True),
            T.StructField("workload", INT, True),
            T.StructField("social_support", INT, True),
            T.StructField("relaxation_min", INT, True),
            T.StructField("stress", INT, True),
        ]
    ),
    "plan_texts": T.StructType(
        [
            T.StructField("plan_id", LONG, True),
            T.StructField("person_id", LONG, True),
            T.StructField("created_at", TS, True),
            T.StructField("plan_text", STRING, True),
        ]
    ),
    "tips": T.StructType([T.StructField("tip_index", INT, True), T.StructField("tip", STRING, True)]),
}
