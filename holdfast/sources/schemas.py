"""Schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The four tables that an employer delivers.
DELIVERY_SCHEMAS = {
    "churn_labels": schema_of(
        member_id=BIGINT, signup_date=DATE, churn=INT, outreach=INT
    ),
    "app_usage": schema_of(member_id=BIGINT, event_type=TEXT, timestamp=TIMESTAMP),
    "web_visits": schema_of(
        member_id=BIGINT, url=TEXT, title=TEXT, description=TEXT, timestamp=TIMESTAMP
    ),
    "claims": schema_of(member_id=BIGINT, icd_code=TEXT, diagnosis_date=DATE),
}

# The event-time column of each event table.
EVENT_TIME_COLUMNS = {
    "app_usage": "timestamp",
    "web_visits": "timestamp",
    "claims": "diagnosis_date",
}

# The warehouse extends the delivered schemas with each member's dataset split and each event's load date.
WAREHOUSE_SCHEMAS = {
    "churn_labels": StructType(
        [*DELIVERY_SCHEMAS["churn_labels"], StructField("split", TEXT)]
    ),
    **{
        name: StructType([*DELIVERY_SCHEMAS[name], StructField("load_date", DATE)])
        for name in EVENT_TIME_COLUMNS
    },
    "pilot_scores": schema_of(
        member_id=BIGINT, prob_if_ignored=DOUBLE, prob_if_called=DOUBLE
    ),
    "pilot_predictions": schema_of(member_id=BIGINT, model=TEXT, churn_prob=DOUBLE),
    "csv_lines": schema_of(
        drop_id=BIGINT, file_path=TEXT, line_no=BIGINT, line_text=TEXT
    ),
    "export_lines": schema_of(
        drop_id=BIGINT, file_path=TEXT, line_no=BIGINT, line_text=TEXT
    ),
    "sentence_model": schema_of(file_name=TEXT, content=BinaryType()),
    "word_vectors": schema_of(word=TEXT, weights=ArrayType(FloatType())),
    "anchor_phrases": schema_of(anchor=TEXT, phrase=TEXT),
    "events": schema_of(event_id=BIGINT, ts=TIMESTAMP, user_id=BIGINT, event_type=TEXT),
}


def delivered_schema(table_name: str) -> StructType:
    """Return the schema of a delivered table. Raise ValueError if the table name is unknown."""
    if table_name not in DELIVERY_SCHEMAS:
        raise ValueError(
            f"Unknown table {table_name!r}; expected one of {', '.join(DELIVERY_SCHEMAS)}."
        )
    return DELIVERY_SCHEMAS[table_name]


def check_schema(df: DataFrame, table_name: str) -> None:
    """Raise ValueError if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in WAREHOUSE_SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"Table {table_name} breaks its schema: {'; '.join(mismatches)}."
        )
