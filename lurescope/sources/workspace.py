"""Where jobs keep their output tables and stream checkpoints.

Output goes under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage that every executor can reach.  Only a local
session that names none gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh private folder.

    On a cluster a machine-local folder would scatter a table over the
    executors' own disks, so a missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="lurescope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``, never shared with another run."""
    return f"{checkpoint_root(spark).rstrip('/')}/lurescope/{job}/{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables of one job, written as Parquet under the checkpoint folder.

    ``keep`` cuts the lineage like a reliable checkpoint: a lost executor
    recomputes from the written files, not from the start.  ``drop`` removes
    tables that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, "stages/" + job)
        self._tables: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._tables)}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        for table, path in self._tables:
            if any(table is t for t in tables):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """``df`` written once under the checkpoint folder and read back."""
    return Scratch(df.sparkSession, label).keep(df)
