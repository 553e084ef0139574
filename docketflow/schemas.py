"""Fixed schemas of the case tables.

Histories are arrays of (value, timestamp) structs; the value field is
``estado`` for procedural states and ``importe`` for claim amounts.
"""

from pyspark.sql import types as T

AMOUNT_ENTRY = T.StructType([
    T.StructField("importe", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])
STATE_ENTRY = T.StructType([
    T.StructField("estado", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])
AMOUNT_HISTORY = T.ArrayType(AMOUNT_ENTRY)
STATE_HISTORY = T.ArrayType(STATE_ENTRY)

MASTER = T.StructType([
    T.StructField("ref", T.StringType()),
    T.StructField("procedimiento", T.StringType()),
    T.StructField("juzgado", T.StringType()),
    T.StructField("cuantia", AMOUNT_HISTORY),
    T.StructField("estado", STATE_HISTORY),
    T.StructField("fecha_creacion", T.TimestampType()),
])
MASTER_COLUMNS = [f.name for f in MASTER.fields]

STAGING = T.StructType([
    T.StructField("ref", T.StringType()),
    T.StructField("cuantia", AMOUNT_HISTORY),
    T.StructField("estado", STATE_HISTORY),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])
STAGING_COLUMNS = [f.name for f in STAGING.fields]

BUS_MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("payload", T.BinaryType()),
])

QUARANTINE = T.StructType(BUS_MESSAGE.fields + [
    T.StructField("reason", T.StringType()),
])

WORKFLOW_RULES = T.StructType([
    T.StructField("flow", T.StringType()),
    T.StructField("from_state", T.StringType()),
    T.StructField("to_state", T.StringType()),
    T.StructField("p", T.DoubleType()),
])

CASE_LOAD_ROWS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Which history holds which value field.
VALUE_FIELD = {"estado": "estado", "cuantia": "importe"}
