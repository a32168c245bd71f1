"""Declared schemas of the inputs and of the derived records.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Taxi ride START and END events, as delivered (arrival order is arrival_time).
RIDE_EVENTS = StructType(
    [
        StructField("ride_id", LongType()),
        StructField("is_start", BooleanType()),
        StructField("event_time", TimestampType()),
        StructField("start_lon", FloatType()),
        StructField("start_lat", FloatType()),
        StructField("end_lon", FloatType()),
        StructField("end_lat", FloatType()),
        StructField("passenger_cnt", IntegerType()),
        StructField("taxi_id", LongType()),
        StructField("driver_id", LongType()),
        StructField("arrival_time", TimestampType()),
    ]
)

# The seven fields every ride job works on.
RIDE_COLUMNS = ["ride_id", "is_start", "event_time", "start_lon", "start_lat", "end_lon", "end_lat"]

# One record of a message log topic (Kafka record layout).
TOPIC_RECORDS = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

# The key-value store.
KV_TABLE = StructType([StructField("key", StringType()), StructField("value", StringType())])

# Geometric shapes: a kind discriminator plus the sizes each kind uses.
SHAPES = StructType(
    [
        StructField("seq", LongType()),
        StructField("kind", StringType()),
        StructField("color", StringType()),
        StructField("base", DoubleType()),
        StructField("height", DoubleType()),
        StructField("radius", DoubleType()),
    ]
)

# What users of a site or an app did.
EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("value", DoubleType()),
        StructField("props", StringType()),
    ]
)

# A time-series point as the enrichment sink writes it.
POINTS = StructType(
    [
        StructField("measurement", StringType()),
        StructField("time_ms", LongType()),
        StructField("value", StringType()),
        StructField("count", LongType()),
    ]
)

TABLE_SCHEMAS = {
    "ride_events": RIDE_EVENTS,
    "message_records": TOPIC_RECORDS,
    "update_records": TOPIC_RECORDS,
    "kv_snapshot": KV_TABLE,
    "shapes": SHAPES,
    "events": EVENTS,
}
