"""Stored tables with one row per key, into which changes merge without rewriting the rest.

A keyed table is cut into pieces by a hash of its key; each piece is a
partition of the catalog table.  A merge reads and rewrites only the pieces that
hold a changed key, so its cost follows the change, not the table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.session import ensure_checkpoint_dir
from tabkit.sources.tables import replace_table

PIECE = "key_piece"
PIECES_PROPERTY = "tabkit.pieces"
# Rows for which a table gets one piece when it is built.
ROWS_PER_PIECE = 1_000_000
# A table whose pieces have grown by this factor is cut anew.
GROWTH = 4


def _piece(keys: list[str], pieces: int) -> Column:
    # hashed with a word of its own, so that pieces don't follow Spark's own hash partitioning
    return F.pmod(F.xxhash64(F.lit(PIECE), *keys), F.lit(pieces)).cast("int")


def read_keyed(spark: SparkSession, name: str) -> DataFrame:
    """The rows of the keyed table ``name``."""
    return spark.table(name).drop(PIECE)


def create_keyed(df: DataFrame, name: str, keys: list[str], rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """Create or replace the keyed table ``name`` from ``df``, which has one row per key; returns the stored rows."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    df = df.checkpoint()
    pieces = max(1, math.ceil(df.count() / rows_per_piece))
    replace_table(df.withColumn(PIECE, _piece(keys, pieces)), name, partition_by=PIECE)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{PIECES_PROPERTY}' = '{pieces}')")
    return read_keyed(spark, name)


def merge_keyed(updates: DataFrame, name: str, keys: list[str], rows_per_piece: int = ROWS_PER_PIECE) -> DataFrame:
    """Merge ``updates``, one row per key, into the keyed table ``name``: known keys are replaced, new ones added.

    Missing key values equal each other.  The same merge again changes nothing, so one that was interrupted is mended
    by running it again.  One merge runs at a time.  A table that has outgrown its pieces is cut anew.
    """
    spark = updates.sparkSession
    stored = spark.table(name)
    pieces = int(spark.sql(f"SHOW TBLPROPERTIES {name}('{PIECES_PROPERTY}')").first()["value"])
    ensure_checkpoint_dir(spark)
    typed = updates.select([F.col(f.name).cast(f.dataType) for f in stored.schema if f.name != PIECE])
    updates = typed.withColumn(PIECE, _piece(keys, pieces)).checkpoint()
    # at most as many as the table has pieces; as literals they prune the folders to read
    touched = [r[0] for r in updates.select(PIECE).distinct().collect()]
    if not touched:
        return read_keyed(spark, name)
    current = stored.where(F.col(PIECE).isin(touched)).alias("current")
    same = reduce(Column.__and__, [F.col(f"current.{k}").eqNullSafe(F.col(f"updates.{k}")) for k in [PIECE, *keys]])
    merged = current.join(updates.alias("updates"), same, "left_anti").unionByName(updates)
    place = next(r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect() if r.col_name == "Location")
    writer = merged.hint("rebalance", PIECE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(PIECE).parquet(place)
    spark.catalog.recoverPartitions(name)  # pieces that were empty so far
    spark.catalog.refreshTable(name)
    rows = read_keyed(spark, name)
    if rows.count() > GROWTH * rows_per_piece * pieces:
        return create_keyed(rows, name, keys, rows_per_piece)
    return rows
