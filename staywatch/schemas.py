"""Schemas for the data that the jobs exchange."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Subscriber attributes in CSV column order. In the CSV files, the label follows as the last column.
ATTRIBUTE_TYPES = {
    "state": STRING,
    "account_length": BIGINT,
    "area_code": BIGINT,
    "international_plan": STRING,
    "voice_mail_plan": STRING,
    "number_vmail_messages": BIGINT,
    "total_day_minutes": DOUBLE,
    "total_day_calls": BIGINT,
    "total_day_charge": DOUBLE,
    "total_eve_minutes": DOUBLE,
    "total_eve_calls": BIGINT,
    "total_eve_charge": DOUBLE,
    "total_night_minutes": DOUBLE,
    "total_night_calls": BIGINT,
    "total_night_charge": DOUBLE,
    "total_intl_minutes": DOUBLE,
    "total_intl_calls": BIGINT,
    "total_intl_charge": DOUBLE,
    "customer_service_calls": DOUBLE,
}

ATTRIBUTE_COLUMNS = tuple(ATTRIBUTE_TYPES)
CATEGORICAL_COLUMNS = tuple(
    name for name in ATTRIBUTE_COLUMNS if ATTRIBUTE_TYPES[name] == STRING
)

# The numeric attributes are the model features. A feature's position here is its index in every feature vector.
FEATURE_COLUMNS = tuple(
    name for name in ATTRIBUTE_COLUMNS if name not in CATEGORICAL_COLUMNS
)

# Numeric columns that are serialised as strings in files, messages and legacy documents.
NUMERIC_TYPES = {name: ATTRIBUTE_TYPES[name] for name in FEATURE_COLUMNS} | {
    "label_index": DOUBLE
}

CSV_ROW_SCHEMA = build_schema(**ATTRIBUTE_TYPES, churn=STRING)
CSV_LINE_SCHEMA = build_schema(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)
SUBSCRIBER_SCHEMA = build_schema(customer_id=BIGINT, **ATTRIBUTE_TYPES, churn=STRING)

_RECORD_TYPES = {
    "record_id": BIGINT,
    "topic_partition": INT,
    "topic_offset": BIGINT,
    "sent_at": TIMESTAMP,
    "customer_id": BIGINT,
    "payload": BinaryType(),
}
RECORD_SCHEMA = build_schema(**_RECORD_TYPES)
REJECT_SCHEMA = build_schema(**_RECORD_TYPES, reason=STRING)

# A prediction as stored in a document database, with every attribute as a string.
PREDICTION_DOCUMENT_SCHEMA = build_schema(
    doc_id=BIGINT,
    stored_at=TIMESTAMP,
    customer_id=BIGINT,
    **dict.fromkeys(ATTRIBUTE_COLUMNS, STRING),
    label_index=STRING,
    prediction=DOUBLE,
    probability=DOUBLE_ARRAY,
)

# A row of the prediction store. ``model_name`` is null for rows loaded from documents, and ``unreadable`` is null
# for all other rows. ``record_id`` identifies the source topic record, ``replaced_prediction`` is the prediction
# before rescoring, and ``label_status`` is the result of the most recent label backfill.
PREDICTION_SCHEMA = build_schema(
    doc_id=BIGINT,
    record_id=BIGINT,
    stored_at=TIMESTAMP,
    stored_day=DATE,
    stored_month=DATE,
    customer_id=BIGINT,
    **ATTRIBUTE_TYPES,
    label_index=DOUBLE,
    prediction=DOUBLE,
    probability=DOUBLE_ARRAY,
    model_name=STRING,
    replaced_prediction=DOUBLE,
    label_status=STRING,
    unreadable=INT,
)

TREE_NODE_SCHEMA = build_schema(
    slot=INT,
    threshold=DOUBLE,
    left_child=INT,
    right_child=INT,
    stay_count=DOUBLE,
    leave_count=DOUBLE,
)
FOREST_TREE_SCHEMA = build_schema(
    tree_id=BIGINT, model_name=STRING, nodes=ArrayType(TREE_NODE_SCHEMA)
)
FOREST_MODEL_SCHEMA = build_schema(model_name=STRING, feature_std=DOUBLE_ARRAY)
