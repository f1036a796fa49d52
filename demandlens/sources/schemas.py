"""Fixed schemas of the raw feeds; nothing is inferred when reading."""

from pyspark.sql import types as T

TRACKING = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("visit_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("delta", T.IntegerType()),
])

# Which visitor a visit belongs to.
VISITS = T.StructType([
    T.StructField("visit_id", T.StringType()),
    T.StructField("visitor_id", T.LongType()),
])

EVENT_LOG = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("visit_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("content", T.StringType()),
])

REQUESTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("visit_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STORES = T.StructType([T.StructField("store_id", T.LongType())])

COUNTERS = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LOOKUP = T.StructType([
    T.StructField("from_value", T.StringType()),
    T.StructField("to_value", T.StringType()),
])

# The generic product-analytics event table some teams already have.
EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

# The body of one dashboard poll in brackets: every click and submission so far.
SNAPSHOT_BODIES = T.ArrayType(T.StructType([
    T.StructField("purchases", T.ArrayType(T.VariantType())),
    T.StructField("emails", T.ArrayType(T.VariantType())),
]))

QUARANTINE = T.StructType(REQUESTS.fields + [T.StructField("reason", T.StringType())])

TABLES = {
    "tracking": TRACKING,
    "visits": VISITS,
    "event_log": EVENT_LOG,
    "requests": REQUESTS,
    "snapshots": SNAPSHOTS,
    "stores": STORES,
    "counters": COUNTERS,
    "lookup": LOOKUP,
    "events": EVENTS,
}
