"""Declared schemas of the input tables and of the typed records.

Every reader passes one of these explicitly; nothing is inferred.
"""

from pyspark.sql import types as T

MEASUREMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

READING_BODIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

ASSIGNMENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

ROOM_BODIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

LOG_HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# The shape a Kafka source delivers; a file-backed log uses the same columns.
ROOM_LOG = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("headers", T.ArrayType(LOG_HEADER)),
])

LOOKUPS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("arg", T.StringType()),
])

TABLES = {
    "measurements": MEASUREMENTS,
    "reading_bodies": READING_BODIES,
    "assignments": ASSIGNMENTS,
    "room_bodies": ROOM_BODIES,
    "room_log": ROOM_LOG,
    "lookups": LOOKUPS,
}

# A typed reading: the record the routing stage works on.
READING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

ROUTED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("room_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])

# Endpoint names of the two lookup requests.
ROOM_FOR_SENSOR_ENDPOINT = "/roomForSensor"
AVERAGE_ENDPOINT = "/average"

# The answer a room-for-sensor lookup gives when the sensor has no room.
UNKNOWN_ROOM = "unknown"
