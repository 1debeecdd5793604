"""Running totals of doubles added one by one, for accounts of any size.

Adding doubles in another order can change the last bits, so a total that must
equal in-order addition can't simply be summed in pieces. But while a total
stays between two powers of two, its last bit has a fixed value, the unit, and
each addition moves the total by a whole number of units: the amount rounded to
the unit. Only an amount exactly halfway between two units depends on the total,
whose units then become even. Whole numbers may be summed in any order, so:

* each account's rows are cut into parts of ``PART_ROWS``;
* a part whose total surely stays between two powers of two is reduced to its
  units, and to how its first halfway amount depends on the units before it;
* the few other parts (a total doubles a few dozen times at most) keep their amounts;
* one short pass over an account's parts gives the total before each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .features import ACCOUNT

PART_ROWS = 100_000

_PART = (ACCOUNT, "_bucket", "_part")
_STARTS = T.StructType([
    T.StructField(ACCOUNT, T.StringType()),
    T.StructField("_bucket", T.LongType()),
    T.StructField("_part", T.LongType()),
    T.StructField("_start", T.DoubleType()),
])


def _units_of_parts(rows: DataFrame) -> DataFrame:
    """The unit of each part's running total; null where it may pass a power of two."""
    amount = F.col("amount")
    sums = rows.groupBy(*_PART).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.greatest(amount, F.lit(0.0))).alias("up"),
        F.sum(F.least(amount, F.lit(0.0))).alias("down"),
    )
    upto = Window.partitionBy(ACCOUNT).orderBy("_bucket", "_part").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.col("up") + F.col("down")).over(upto) - F.col("up") - F.col("down")
    # More than all roundings so far can add up to.
    slack = F.sum("n").over(upto) * F.sum(F.col("up") - F.col("down")).over(upto) * F.lit(2.0 ** -50)
    bounds = sums.select(*_PART, (start + F.col("down") - slack).alias("low"), (start + F.col("up") + slack).alias("high"))
    power = F.pow(F.lit(2.0), F.floor(F.log2("low")))
    inside = (F.col("low") > 0) & (F.col("low") >= power) & (F.col("high") < 2 * power)
    return bounds.select(*_PART, F.when(inside, power * F.lit(2.0 ** -52)).alias("_unit"))


def _in_units(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``_units``, the units moved since the part's start without halfway amounts'
    roundings up, and for halfway amounts ``_odd``: whether the units since the last one are odd."""
    w = Window.partitionBy(*_PART).orderBy(*order)
    scaled = F.col("amount") / F.col("_unit")
    whole = F.floor(scaled)
    rest = scaled - whole
    moved = rows.select("*", (rest == 0.5).alias("_half"),
                        F.sum(whole + (rest > 0.5).cast("long")).over(w).alias("_units"))
    last_half = F.last(F.when(F.col("_half"), F.col("_units")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    return moved.select("*", F.when(F.col("_half"), last_half).alias("_last")).select(
        "*", F.pmod(F.col("_units") - F.col("_last"), F.lit(2)).alias("_odd"))


def _starts(parts: pd.DataFrame) -> pd.DataFrame:
    """The total before each part of one account."""
    parts = parts.sort_values(["_bucket", "_part"])
    total = 0.0
    starts = []
    for unit, units, ups, first_half, amounts in zip(
            parts["_unit"], parts["units"], parts["ups"], parts["first_half"], parts["amounts"]):
        starts.append(total)
        if pd.isna(unit):
            total = float(np.add.accumulate(np.concatenate([[total], amounts]))[-1])
        else:
            before = int(total / unit)
            up = 0 if pd.isna(first_half) else (before + int(first_half)) % 2
            total = (before + int(units) + int(ups) + up) * unit
    return parts[list(_PART)].assign(_start=starts)


def ordered_totals(txns: DataFrame, bucket: Column, order: Sequence[str],
                   part_rows: int = PART_ROWS) -> DataFrame:
    """``account_id``, ``seq`` and ``amount_total_prior``: the account's earlier
    amounts added one by one in ``order``, to the last bit.

    ``bucket`` is a whole number that never falls along ``order``, which ends in
    ``seq``; rows stored twice share it and count once. Amounts must not be null.
    """
    within = Window.partitionBy(ACCOUNT, "_bucket").orderBy(*order)
    slim = txns.select(ACCOUNT, bucket.cast("long").alias("_bucket"), *order, "amount")
    rows = slim.withColumn("_before", F.lag("seq").over(within)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("seq"))
    ).withColumn("_position", F.count(F.lit(1)).over(within.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("_part", F.floor(F.col("_position") / F.lit(part_rows))).drop("_before", "_position")
    rows = _in_units(rows.join(_units_of_parts(rows), list(_PART)), order)

    kept = F.when(F.col("_unit").isNull(), F.struct(*order, "amount"))
    parts = rows.groupBy(*_PART).agg(
        F.first("_unit").alias("_unit"),
        F.max_by("_units", F.struct(*order)).alias("units"),
        F.coalesce(F.sum("_odd"), F.lit(0)).alias("ups"),
        F.max(F.when(F.col("_half") & F.col("_last").isNull(), F.pmod("_units", F.lit(2)))).alias("first_half"),
        F.sort_array(F.collect_list(kept)).getField("amount").alias("amounts"),
    )
    starts = parts.groupBy(ACCOUNT).applyInPandas(_starts, _STARTS)

    w = Window.partitionBy(*_PART).orderBy(*order)
    before = (F.col("_start") / F.col("_unit")).cast("long")
    up = F.when(F.col("_half"), F.coalesce("_odd", F.pmod(F.col("_units") + before, F.lit(2)))).otherwise(F.lit(0))
    plain = F.when(F.row_number().over(w) == 1, F.col("_start") + F.col("amount")).otherwise(F.col("amount"))
    totals = rows.join(starts, list(_PART)).select("*", up.alias("_up"), plain.alias("_plain")).select(
        *_PART, *order, "_start",
        F.when(F.col("_unit").isNull(), F.sum("_plain").over(w))
        .otherwise((before + F.col("_units") + F.sum("_up").over(w)) * F.col("_unit")).alias("_total"))
    return totals.select(ACCOUNT, "seq", F.coalesce(F.lag("_total").over(w), "_start").alias("amount_total_prior"))
