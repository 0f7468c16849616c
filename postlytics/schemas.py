"""Fixed schemas of the inputs and outputs."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One record as delivered by the broker (the Kafka source's column layout).
BROKER_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Lines taken from the relay's queue.
RELAY_MESSAGE = StructType(
    [
        StructField("seq", LongType()),
        StructField("polled_at", TimestampType()),
        StructField("message", StringType()),
    ]
)

# The few post members the jobs read.  Strings are read as variants, so that a
# number or object in their place is seen as such and never marks the payload
# as corrupt; only a malformed document or a ``user`` that is not an object does.
POST_MEMBERS = "id string, created_at variant, timestamp_ms variant, text variant, user struct<location: string, id: variant>"

# Relay lines only need their text member to be checked.
RELAY_MEMBERS = "text variant"

# Clean posts and rejects side by side, as written by ``classify_and_clean``.
POSTS_SCHEMA = (
    "partition int, offset bigint, post_id bigint, day date, country string, "
    "words array<string>, reason string, payload string, outcome string"
)
