"""tidemark: change-data replication on stock Spark.

A publisher lands CSV files in a folder; tidemark streams them into a
published table and a versioned change feed.  Recipients keep copies
(replicas) of the table up to date, either by a full refresh or by an
incremental sync that reads the feed from the replica's high-water mark,
compacts it to one change per key and merges it.

Everything is expressed with DataFrames, Structured Streaming and Parquet,
for any key and payload columns.
"""

__version__ = "0.1.0"
