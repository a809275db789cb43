"""Customers behind the calls: calls that share a document or a billing account, over any chain of such calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.components import connected_groups
from tabkit.sources.tables import read_table

IDENTIFIERS = ["document_identification", "billing_account_id"]


def customers(steps: DataFrame) -> DataFrame:
    """One row per call with its ``customer_id``, the smallest call id of the customer, and the customer's ``calls``.

    Missing and blank identifiers link nothing, and a document never equals an account.  Phone numbers don't count, as
    many customers may share a line.  Each identifier links its calls to the smallest of them, not to each other, so a
    document on very many calls costs one link a call.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in IDENTIFIERS])).alias("i")
    used = steps.select("ivr_id", named).where(F.col("i.value").rlike(r"(?U)\S")).select("ivr_id", "i.kind", "i.value").distinct()
    first = used.groupBy("kind", "value").agg(F.min("ivr_id").alias("first"))
    groups = connected_groups(used.join(first, ["kind", "value"]).select("ivr_id", "first"))
    calls = steps.where("ivr_id IS NOT NULL").select("ivr_id").distinct()
    placed = calls.join(groups.withColumnRenamed("member", "ivr_id"), "ivr_id", "left")
    placed = placed.select("ivr_id", F.coalesce("group", "ivr_id").alias("customer_id"))
    return placed.join(placed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("calls")), "customer_id").select("ivr_id", "customer_id", "calls")


def ivr_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Follow customers who call from several phones."""
    return customers(read_table(spark, folder, "ivr_steps"))
