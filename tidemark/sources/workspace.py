"""Folders and catalog names owned by one run of a job.

Tables, feeds, staging areas and stream checkpoints live under a shared
folder: the cluster's ``spark.checkpoint.dir`` (falling back to the
warehouse directory), never a machine-local temporary folder.  Each run gets
its own sub-folder and its own catalog database, so concurrent runs never
collide.  A workspace deletes only folders it created itself in this run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, else the warehouse directory."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the shared one that no other run uses."""
    return f"{shared_root(spark)}/tidemark/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the session has no directory yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tidemark-checkpoints")


class Workspace:
    """A folder plus a catalog database for the tables of one job.

    By default both are new.  A ``run`` name of your own makes them last: the
    next workspace with the same ``name`` and ``run`` opens what is there.
    """

    def __init__(self, spark: SparkSession, name: str, root: str | None = None, run: str | None = None):
        self.spark = spark
        self.lasting = run is not None
        run = run or uuid.uuid4().hex[:12]
        self.name = f"{name}-{run}"
        self.root = f"{(root or shared_root(spark)).rstrip('/')}/tidemark/{self.name}"
        self.database = f"tidemark_{name.replace('-', '_')}_{run}"
        self._made: set[str] = set()
        ensure_checkpoint_dir(spark)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.path('catalog')}'")

    def path(self, name: str) -> str:
        """A folder under the workspace's root; recorded as made by this run unless it was there before."""
        p = f"{self.root}/{name}"
        if not self.lasting or not self.exists(p):
            self._made.add(p)
        return p

    def exists(self, path: str) -> bool:
        """Whether a file or folder is there."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))

    def on_disk(self) -> bool:
        """Whether the workspace is on a local or mounted disk."""
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        return root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"

    def table(self, name: str) -> str:
        """Fully qualified catalog name of table ``name`` in this run's database."""
        return f"`{self.database}`.`{name}`"

    def save_table(self, df, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` as a new catalog table of this run (Parquet at a run folder); returns its name."""
        writer = df.write.mode("errorifexists").format("parquet").option("path", self.path(f"saved/{name}"))
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(self.table(name))
        return self.table(name)

    def made(self, path: str) -> bool:
        """Whether this run made a folder, or one that holds it."""
        return any(path == p or path.startswith(f"{p}/") for p in self._made)

    def remove(self, path: str) -> bool:
        """Delete a folder this workspace made, or what lies in one; anything else is refused."""
        if not self.made(path):
            raise ValueError(f"refusing to delete {path!r}: not created by this run")
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(conf).delete(hpath, True))

    def drop(self) -> None:
        """Drop this run's database and every table in it (their folders belong to the run)."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
