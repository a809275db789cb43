"""Table I/O.

Every reader takes a folder or file path from the caller; nothing here knows
where data lives.  Writers go through the catalog (``saveAsTable``) so the
cluster's warehouse decides the storage location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def replace_table(
    df: DataFrame, name: str, bucket_by: str | None = None, buckets: int | None = None, partition_by: str | None = None
) -> DataFrame:
    """Create or replace catalog table ``name`` from ``df`` and return the stored table.

    Reading the stored table back cuts the lineage, so later steps restart
    from the written files instead of recomputing the whole plan after an
    executor loss.  ``bucket_by`` lays the files out by a key so later joins
    and groupings on it need no shuffle; ``partition_by`` gives each of a
    column's values a folder of its own.

    Each build writes a folder of its own in the warehouse, and the table then
    points there.  A build so neither meets leftovers nor another build's
    files.  Earlier folders stay for their readers.
    """
    spark = df.sparkSession
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("overwrite").format("parquet")
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(n, bucket_by).write.mode("overwrite").format("parquet").bucketBy(n, bucket_by)
    if partition_by:
        writer = df.hint("rebalance", partition_by).write.mode("overwrite").format("parquet").partitionBy(partition_by)
    writer.option("path", folder).saveAsTable(name)
    return spark.table(name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Headered delimited text.

    With a declared ``schema`` no inference pass runs.  ``multi_line`` keeps
    quoted newlines inside one field; it stops Spark from splitting a file
    across tasks, so use it only for inputs that need it.  A leading
    byte-order mark is dropped by the reader.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: str | None = None) -> None:
    """Headered delimited text, one folder (or one folder per ``partition_by`` value)."""
    writer = df.write.mode("overwrite").option("header", True).option("sep", sep).option("quote", '"').option(
        "escape", '"'
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: StructType,
    corrupt_column: str = "_corrupt_record",
) -> DataFrame:
    """JSON lines (plain or gzip) with a declared schema.

    Malformed lines are kept in ``corrupt_column`` with every data column
    NULL, so callers can set them aside.  Gzip files do not split; the
    returned frame has one partition per file.
    """
    full = StructType(schema.fields + [StructType.fromJson({"type": "struct", "fields": [
        {"name": corrupt_column, "type": "string", "nullable": True, "metadata": {}}]}).fields[0]])
    return (
        spark.read.schema(full)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_column)
        .json(path)
    )


BYTE_ORDER_MARK = "\ufeff"


def write_delimited_with_bom(df: DataFrame, path: str, sep: str = ";") -> None:
    """Headered delimited text whose every file starts with a UTF-8 byte-order mark.

    The mark is written as the first character of the header, which is
    where spreadsheet exports put it.  Fields holding the separator, quotes
    or newlines are double-quoted; NULL is an empty field.
    """
    first = df.columns[0]
    marked = df.withColumnRenamed(first, BYTE_ORDER_MARK + first)
    write_csv(marked, path, sep=sep)
