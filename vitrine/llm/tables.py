"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import scratch_path

#: Up to so many rows of ids, about 16 MB, are sent to every executor instead of shuffling texts.
SMALL_ROWS = 1_000_000

#: Folder of each table that ``stored`` has written in this run.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and reads it back.

    This cuts the lineage: a lost executor costs only a reread, and later steps
    do not compute ``df`` again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes the files of tables from ``stored`` that nothing will read any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def join_small(df: DataFrame, small: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join that sends ``small``, a few ids a row, to every executor if it is counted to be small, and shuffles otherwise."""
    return df.join(F.broadcast(small) if small.count() <= SMALL_ROWS else small, on, how)
