"""Scans of the stored tables and the sinks that write them.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Readers always apply the declared schema; writers use plain Parquet with the
partitioning the table needs for pruning.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of one stored input table with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def by_request_date(df: DataFrame) -> DataFrame:
    """Group a batch's rows by request date for writing, sized by adaptive execution.

    The ``rebalance`` hint shuffles rows of one date together, and adaptive
    execution splits a date holding too many rows into several tasks, so each
    date folder gets a few well-sized files whatever the skew between dates.
    Rows are ordered by date text within each file.
    """
    return df.hint("rebalance", "request_date").sortWithinPartitions("request_date", "obsDt")


def append_observations(df: DataFrame, path: str) -> None:
    """Append a batch to the raw sightings table, one folder per request date.

    No deduplication: loading a day twice doubles its rows, as the daily load
    always has. Use :func:`replace_days` for an idempotent rerun.
    """
    by_request_date(df).write.mode("append").partitionBy("request_date").parquet(path)


def replace_day(df: DataFrame, path: str, column: str, day, within=()) -> None:
    """Replace everything a table partitioned by date holds for one day, also with nothing.

    ``within`` names further partition columns below the date.
    """
    (df.drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*within).parquet(f"{path.rstrip('/')}/{column}={day.isoformat()}"))


def replace_days(df: DataFrame, path: str, column: str, days, within=(), order=(), placed: bool = False) -> None:
    """Replace the given days of a table partitioned by date; other days keep their files.

    A day without rows in ``df`` ends up empty. Days new to the table are written
    together. The rows of days that it already holds are computed and stored first, so
    a failure while computing them leaves the table as it was; they are then swapped in
    together, or one by one where there are partitions ``within`` a day. The table exists
    afterwards, also without any days. Days new to the table are not shuffled again if the
    rows are ``placed``, that is, each day's lie in few partitions already.
    """
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder(path))
    held = [day for day in days if files.exists(folder(f"{path.rstrip('/')}/{column}={day.isoformat()}"))]
    fresh = [day for day in days if day not in held]

    def rows(some, placed=False):
        found = df.filter(F.col(column).isin(some))
        return (found if placed else found.hint("rebalance", column)).sortWithinPartitions(column, *within, *order)

    if held:
        df = stored(df.filter(F.col(column).isin(days)), "replaced-days")
    if fresh:
        rows(fresh, placed and not held).write.mode("append").partitionBy(column, *within).parquet(path)
    if held and not within:
        found = {row[0] for row in df.select(column).filter(F.col(column).isin(held)).distinct().collect()}
        (rows(held).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(path))
        held = [day for day in held if day not in found]
    for day in held:
        replace_day(rows([day]), path, column, day, within)


def replace_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole snapshot table.

    The rows are computed and stored elsewhere first, so a failure while
    computing them leaves the old snapshot as it was, and ``df`` may read it.
    """
    stored(df, "new-snapshot").write.mode("overwrite").parquet(path)


def materialize_table(df: DataFrame, root: str, layer: str, name: str,
                      partition_by: list[str] | None = None) -> str:
    """Fully replace a built table under ``<root>/<layer>/<name>``."""
    path = f"{root.rstrip('/')}/{layer}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes for itself.

    This is the cluster's checkpoint folder, which every executor must reach.
    Only a local session may go without one; it uses the SQL warehouse folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a new, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    This cuts its lineage, and its size is then known to the optimizer.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
