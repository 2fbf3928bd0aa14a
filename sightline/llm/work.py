"""Tables in, intermediate tables out: what the jobs of this package share."""

from __future__ import annotations

import gc
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words; everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]"
#: Folders that ``stored`` wrote in this run, by table.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which all executors reach.

    Only a local session may go without it; it then uses the SQL warehouse folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared folder and read back.

    This cuts the lineage: a lost executor costs no recomputation of earlier steps.
    """
    path = f"{shared_folder(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the folders of tables that ``stored`` returned and that nothing reads any more."""
    for table in tables:
        jvm = table.sparkSession._jvm
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def broadcast_if_small(table: DataFrame, most: int) -> DataFrame:
    """``table`` to be sent to all executors if it has at most ``most`` rows; else Spark shuffles the join."""
    return F.broadcast(table) if table.count() <= most else table


def free_shuffle_files(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps.

    Spark keeps them until the driver collects the plans that wrote them as garbage, which
    it may put off while executors' disks fill up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def words_of(text):
    """Array of a text's words; NULL counts as an empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")
