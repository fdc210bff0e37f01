"""Session helpers: table access and a reliable checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = ("fastq_lines", "sample_sheet", "reference_lines", "sam_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go there so that a lost executor
    never loses data that only lived on its local disk.  Where the setting
    is absent, a folder inside the session's warehouse (shared storage on a
    cluster) is used instead.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    One pass writes the rows (``DataFrame.checkpoint`` would compute an
    unpersisted plan twice), the stored table survives lost executors, later
    plans start from it, and its file sizes steer adaptive join planning.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` into ``spark.sql.shuffle.partitions`` parts.

    Used before a stage that multiplies rows (seeds from tiles or reads) or
    runs the Python scoring kernel: a small input read from one file, or a
    shuffle that adaptive execution coalesced, would otherwise leave that
    work to one task.  An explicit partition count is never coalesced.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)


def parts_for(df: DataFrame) -> int:
    """Parts to deal the rows of a scanned table into before they are grouped.

    A scan gives a task up to ``spark.sql.files.maxPartitionBytes`` of compressed
    rows.  Grouped there, they take many times that in memory; a quarter of
    them to a part keeps this small however large the table is.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * df.rdd.getNumPartitions())
