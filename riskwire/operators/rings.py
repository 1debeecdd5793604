"""Rings of accounts that share devices or IP addresses in flagged payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components

# Texts that stand for a missing value in stored scores.
MISSING = ("", "None")


def fraud_rings(scored: DataFrame) -> DataFrame:
    """One row per account that flagged payments link to another account.

    Accounts with the same device or the same address are linked, at any time and over any number of
    steps. ``ring_id`` is the ring's smallest account, ``ring_accounts`` its size and ``ring_transactions`` its
    number of different transactions. A device that very many accounts share links each
    with the smallest of them only, which connects them all the same.
    """
    flagged = scored.where("fraud_detected").select("account_id", "transaction_id", "device_id", "ip_address")
    uses = flagged.select("account_id", F.explode(F.array(
        F.struct(F.lit("device").alias("kind"), F.col("device_id").alias("value")),
        F.struct(F.lit("address").alias("kind"), F.col("ip_address").alias("value")))).alias("u"))
    uses = uses.where(~F.col("u.value").isin(*MISSING)).select("account_id", "u.kind", "u.value").distinct()
    first = uses.groupBy("kind", "value").agg(F.min("account_id").alias("b"), F.max("account_id").alias("last")).where("b < last")
    links = uses.join(first, ["kind", "value"]).select(F.col("account_id").alias("a"), "b")
    rings = connected_components(links).select(F.col("id").alias("account_id"), F.col("component").alias("ring_id"))
    sizes = rings.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_accounts"))
    transactions = flagged.join(rings, "account_id").select("ring_id", "transaction_id").distinct().groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_transactions"))
    return rings.join(sizes, "ring_id").join(transactions, "ring_id").select("account_id", "ring_id", "ring_accounts", "ring_transactions")
