"""Column names, change types and declared schemas shared by all modules."""

from __future__ import annotations

from pyspark.sql import types as T

# Change types written in a raw change feed.
INSERT = "insert"
DELETE = "delete"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
# In a compacted change set the post-image is labelled plainly as an update.
UPDATE = "update"

# Metadata columns of a raw change feed and their change-set names.
FEED_CHANGE_TYPE = "_change_type"
FEED_VERSION = "_commit_version"
FEED_TIMESTAMP = "_commit_timestamp"
CHANGE_TYPE = "change_type"
COMMIT_VERSION = "commit_version"
COMMIT_TIMESTAMP = "commit_timestamp"
FEED_TO_CHANGE_SET = {
    FEED_CHANGE_TYPE: CHANGE_TYPE,
    FEED_VERSION: COMMIT_VERSION,
    FEED_TIMESTAMP: COMMIT_TIMESTAMP,
}

# The version a versioned replica row was last changed at.
LATEST_VERSION = "latest_version"

# Default key of the published table.
DEFAULT_KEYS = ("origin",)

# Published table and plain replica: origin STRING, amount BIGINT.
TABLE_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType(), True),
    T.StructField("amount", T.LongType(), True),
])


def feed_schema(table_schema: T.StructType = TABLE_SCHEMA) -> T.StructType:
    """Schema of a change feed: the table's columns plus the three metadata columns."""
    return T.StructType(list(table_schema.fields) + [
        T.StructField(FEED_CHANGE_TYPE, T.StringType(), True),
        T.StructField(FEED_VERSION, T.LongType(), True),
        T.StructField(FEED_TIMESTAMP, T.TimestampType(), True),
    ])


def replica_schema(table_schema: T.StructType = TABLE_SCHEMA) -> T.StructType:
    """Schema of a versioned replica: the table's columns plus ``latest_version``."""
    return T.StructType(list(table_schema.fields) + [
        T.StructField(LATEST_VERSION, T.LongType(), True),
    ])


FEED_SCHEMA = feed_schema()
REPLICA_SCHEMA = replica_schema()


def payload_columns(columns, keys, exclude=()) -> list[str]:
    """Columns that are neither keys nor listed in ``exclude``, in their order."""
    skip = set(keys) | set(exclude) | set(FEED_TO_CHANGE_SET) | set(FEED_TO_CHANGE_SET.values()) | {LATEST_VERSION}
    return [c for c in columns if c not in skip]
