"""Merchants where card data was probably stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compromised_merchants(txns: DataFrame) -> DataFrame:
    """Per merchant, how many of the cards that paid there were defrauded later.

    A card's payments count up to its first labelled fraud. ``share`` is the part of a merchant's cards that were
    defrauded later, ``overall_share`` that of all cards, and ``lift`` how many times larger the
    merchant's is (null without any fraud). Repeated rows change nothing.
    """
    first_fraud = txns.where("is_fraud").groupBy("card_id").agg(F.min("timestamp_ms").alias("first_fraud"))
    paid = txns.where("not is_fraud").groupBy("merchant_id", "card_id").agg(F.min("timestamp_ms").alias("first_paid"))
    visits = paid.join(first_fraud, "card_id", "left").where("first_fraud is null or first_paid < first_fraud")
    counts = [F.count_distinct("card_id").alias("cards"), F.count_distinct(F.when(F.col("first_fraud").isNotNull(), F.col("card_id"))).alias("later")]
    cards, later = visits.agg(*counts).first()
    overall = later / cards if cards else 0.0
    merchants = visits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards"), F.count("first_fraud").alias("later_defrauded"))
    share = F.col("later_defrauded") / F.col("cards")
    return merchants.select("merchant_id", "cards", "later_defrauded", share.alias("share"), F.lit(overall).alias("overall_share"),
                            (share / F.lit(overall) if overall else F.lit(None).cast("double")).alias("lift"))
