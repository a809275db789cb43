"""Intermediate tables on the storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabkit.session import scratch_path


class Scratch:
    """A fresh folder below ``spark.checkpoint.dir`` for one run of one operator.

    ``keep`` writes a table and reads it back: the work is done once, the
    lineage is cut and no executor's loss loses it.  ``drop`` removes a table
    that this run wrote and no longer needs; what the result still reads stays.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = scratch_path(spark, name)
        self._written: set[str] = set()

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        path = f"{self.folder}/{table}"
        df.write.parquet(path)
        self._written.add(table)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, table: str) -> None:
        if table in self._written:
            self._written.remove(table)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{table}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` begins with it."""
    taken = [c.lower() for c in df.columns]
    while any(c.startswith(name.lower()) for c in taken):
        name = f"_{name}"
    return name
