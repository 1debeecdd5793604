"""Backtests: attack injection, recall checks, rule variants and rescoring."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, RuleConfig
from ..sources.tables import flatten_location, scoreable
from .hot_arrival import skew_aware_arrival_features
from .rules import all_rules, raw_score
from .scoring import conform_scored, score_features

# Places and merchants that bursts draw from; both lists come from the table itself.
MOST_CHOICES = 64
ONLINE_CATEGORY = "online_retail"

ATTACK_KINDS = ("geo_velocity", "card_testing", "rapid_succession")
# Slot stride that keeps injected seqs between the anchor and the next
# original row (a burst has at most 25 rows).
SEQ_STRIDE = 64


def _unit(seed: int, *parts: Column) -> Column:
    """A deterministic number in [0, 1) from a hash of the seed and parts."""
    h = F.xxhash64(F.lit(seed), *parts)
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def _choices(txns: DataFrame, keep: Column, *columns: str) -> list:
    """The most frequent values of ``columns`` among the rows that ``keep`` holds for."""
    counts = txns.where(keep).groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), *columns).limit(MOST_CHOICES).drop("rows").collect()


def _pick(choices: list, chance: Column, field: str, otherwise: Column) -> Column:
    """``field`` of the choice that ``chance`` in [0, 1) falls on; ``otherwise`` without choices."""
    if not choices:
        return otherwise
    values = F.array(*[F.lit(c[field]) for c in choices])
    return F.element_at(values, F.floor(chance * F.lit(len(choices))).cast("int") + 1)


def inject_attacks(txns: DataFrame, kinds: Sequence[str] = ATTACK_KINDS, every: int = 200,
                   seed: int = 0) -> DataFrame:
    """The table with labelled attack bursts added (see ``attack_bursts``)."""
    base, bursts = attack_bursts(txns, kinds, every, seed)
    return base.unionByName(bursts)


def attack_bursts(txns: DataFrame, kinds: Sequence[str] = ATTACK_KINDS, every: int = 200,
                  seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The table's own rows, and labelled attack bursts after about one in ``every``.

    Anchors and every choice are drawn from a hash of ``(seed,
    transaction_id, position)``, so the result is the same however the table
    is partitioned. Bursts follow the anchor in arrival order: original
    ``seq`` values are multiplied by ``SEQ_STRIDE`` and burst rows take the
    slots right after their anchor. Shares: 33% impossible travel, 33% card
    testing, 34% rapid succession (among the requested kinds).

    * impossible travel: a normal row at the anchor's place and time, then at
      +180 s a row of 800-4,000 in a place of the table in a high-risk country;
    * card testing: 15 rows of 0.01-1.99, 10 s apart, at one of
      the table's online merchants, then at +155 s a row of 2,000-8,000;
    * rapid succession: 25 rows of 50-500, 4 s apart.
    """
    kinds = [k for k in ATTACK_KINDS if k in kinds]
    if not kinds:
        return txns, txns.limit(0)
    tid = F.col("transaction_id")
    base = txns.withColumn("seq", F.col("seq") * F.lit(SEQ_STRIDE))
    anchor_pick = _unit(seed, tid, F.lit(-1))
    anchors = base.where(scoreable_location() & (anchor_pick < F.lit(1.0 / every)))
    roll = _unit(seed, tid, F.lit(-2))
    shares = {"geo_velocity": 0.33, "card_testing": 0.33, "rapid_succession": 0.34}
    total_share = sum(shares[k] for k in kinds)
    kind_col = None
    acc = 0.0
    for k in kinds:
        acc += shares[k] / total_share
        cond = roll < F.lit(acc) if k != kinds[-1] else F.lit(True)
        kind_col = F.when(cond, F.lit(k)) if kind_col is None else kind_col.when(cond, F.lit(k))
    anchors = anchors.withColumn("_kind", kind_col)
    sizes = F.when(F.col("_kind") == "geo_velocity", F.lit(2)).when(F.col("_kind") == "card_testing", F.lit(16)).otherwise(F.lit(25))
    burst = anchors.withColumn("_pos", F.explode(F.sequence(F.lit(1), sizes)))
    pos = F.col("_pos")
    u_amt = _unit(seed, tid, pos)
    u_city = _unit(seed, tid, pos, F.lit(7))
    u_shop = _unit(seed, tid, F.lit(8))
    kind = F.col("_kind")
    ts0 = F.col("timestamp_ms")

    flat = flatten_location(txns.where(scoreable_location()))
    places = _choices(flat, F.upper(F.trim("country")).isin(sorted(DEFAULT_CONFIG.high_risk_countries)), "country", "city", "latitude", "longitude")
    shops = _choices(txns, F.col("merchant_category") == ONLINE_CATEGORY, "merchant_id", "merchant_name", "merchant_category")
    risky_loc = F.struct(*[_pick(places, u_city, c, F.col("location")[c]).alias(c) for c in ("country", "city", "latitude", "longitude")])

    def cents(lo: float, hi: float) -> Column:
        return F.round(F.lit(lo) + u_amt * F.lit(hi - lo), 2)

    geo_second = (kind == "geo_velocity") & (pos == 2)
    geo_first = (kind == "geo_velocity") & (pos == 1)
    ct_small = (kind == "card_testing") & (pos <= 15)
    ct_big = (kind == "card_testing") & (pos == 16)

    pattern = (
        F.when(geo_first, F.lit("none")).when(geo_second, F.lit("geo_velocity"))
        .when(ct_small, F.lit("card_testing")).when(ct_big, F.lit("high_amount"))
        .otherwise(F.lit("rapid_succession"))
    )
    amount = (
        F.when(geo_first, F.col("amount"))
        .when(geo_second, F.lit(800.0) + u_amt * F.lit(3200.0))
        .when(ct_small, cents(0.01, 1.99))
        .when(ct_big, cents(2000.0, 8000.0))
        .otherwise(cents(50.0, 500.0))
    )
    ts = (
        F.when(geo_first, ts0).when(geo_second, ts0 + F.lit(180_000))
        .when(ct_small, ts0 + (pos - 1) * F.lit(10_000))
        .when(ct_big, ts0 + F.lit(155_000))
        .otherwise(ts0 + (pos - 1) * F.lit(4_000))
    )
    location = F.when(geo_second, risky_loc).otherwise(F.col("location"))
    merchant_id = F.when(ct_small, _pick(shops, u_shop, "merchant_id", F.col("merchant_id"))).otherwise(F.col("merchant_id"))
    merchant_name = F.when(ct_small, _pick(shops, u_shop, "merchant_name", F.col("merchant_name"))).otherwise(F.col("merchant_name"))
    merchant_category = F.when(ct_small, _pick(shops, u_shop, "merchant_category", F.col("merchant_category"))).otherwise(F.col("merchant_category"))
    new_id = F.concat(tid, F.lit("-"), kind, F.lit("-"), pos.cast("string"))
    injected = burst.select(
        *[
            {
                "transaction_id": new_id,
                "amount": amount,
                "merchant_id": merchant_id,
                "merchant_name": merchant_name,
                "merchant_category": merchant_category,
                "location": location,
                "timestamp_ms": ts,
                "is_fraud": pattern != "none",
                "fraud_pattern": pattern,
                "seq": F.col("seq") + pos,
                "event_time": F.lit(None).cast("string"),
            }.get(c, F.col(c)).alias(c)
            for c in txns.columns
        ]
    )
    return base, injected


def scoreable_location() -> Column:
    return (
        F.col("location").isNotNull() & F.col("location.country").isNotNull()
        & F.col("location.latitude").isNotNull() & F.col("location.longitude").isNotNull()
    )


def detection_check(expected: DataFrame, alert_rows: DataFrame) -> DataFrame:
    """Per fraud pattern: labelled transactions expected, detected, missed, recall.

    Expected ids are the distinct labelled transaction ids (with their
    pattern); an id is detected when any of its rows reached the alerts.
    Both sides are reduced to distinct ids before the join.
    """
    exp = expected.where(F.col("is_fraud")).select("transaction_id", "fraud_pattern").distinct()
    hit = alert_rows.select("transaction_id").distinct().withColumn("_hit", F.lit(1))
    joined = exp.join(hit, "transaction_id", "left")
    agg = joined.groupBy("fraud_pattern").agg(
        F.count(F.lit(1)).alias("expected"), F.count(F.col("_hit")).alias("detected")
    )
    return agg.select(
        "fraud_pattern", "expected", "detected",
        (F.col("expected") - F.col("detected")).alias("missed"),
        (F.col("detected") / F.col("expected")).alias("recall"),
    )


def variant_config(row: dict) -> RuleConfig:
    """A ``RuleConfig`` from one row of the rule variants table."""
    return DEFAULT_CONFIG.with_overrides(
        high_amount_threshold=row.get("high_amount_threshold"),
        high_amount_cap=row.get("high_amount_cap"),
        spend_multiplier=row.get("spend_multiplier"),
        spend_min_history=row.get("spend_min_history"),
        high_risk_countries=row.get("high_risk_countries"),
        max_speed_kmh=row.get("max_speed_kmh"),
        geo_window_ms=row.get("geo_window_ms"),
        velocity_window_ms=row.get("velocity_window_ms"),
        velocity_threshold=row.get("velocity_threshold"),
        micro_amount=row.get("micro_amount"),
        card_test_count=row.get("card_test_count"),
        buffer_cap=row.get("buffer_cap"),
        alert_threshold=row.get("alert_threshold"),
    )


# Variants compared in one pass over the transactions; more take more passes.
VARIANTS_PER_PASS = 64


def rule_variant_backtest(txns: DataFrame, variants: DataFrame) -> DataFrame:
    """Score the table under every rule variant and compare with labels.

    ``VARIANTS_PER_PASS`` variants share a pass, in which history is computed once
    in arrival order.
    """
    rows = [r.asDict() for r in variants.collect()]
    if not rows:
        counts = "scored long, flagged long, true_pos long, false_pos long, false_neg long"
        return txns.sparkSession.createDataFrame([], f"variant_id string, {counts}, precision double, recall double")
    configs = [(r["variant_id"], variant_config(r)) for r in rows]
    passes = [_compare_variants(txns, configs[at:at + VARIANTS_PER_PASS]) for at in range(0, len(configs), VARIANTS_PER_PASS)]
    return reduce(DataFrame.unionByName, passes)


def _compare_variants(txns: DataFrame, configs: list[tuple[str, RuleConfig]]) -> DataFrame:
    """Counts per variant from one pass.

    The buffer fold runs once per distinct (window, cap, micro amount) setting; each
    variant's flag is a column, and one aggregate counts all variants.
    """
    settings: list[tuple[int, int, float]] = []
    for _, cfg in configs:
        if cfg.fold_key not in settings:
            settings.append(cfg.fold_key)
    flat = scoreable(flatten_location(txns))
    feats = skew_aware_arrival_features(flat, DEFAULT_CONFIG.with_overrides(
        velocity_window_ms=settings[0][0], buffer_cap=settings[0][1], micro_amount=settings[0][2]
    ), extra_settings=settings[1:])
    aggs = [F.count(F.lit(1)).alias("scored"), F.count_if(F.col("is_fraud")).alias("labelled")]
    for i, (vid, cfg) in enumerate(configs):
        k = settings.index(cfg.fold_key)
        suffix = "" if k == 0 else f"_{k}"
        rules = all_rules(cfg, velocity=f"velocity{suffix}", micro_count=f"micro_count{suffix}")
        flagged = raw_score(rules) >= F.lit(float(cfg.alert_threshold))
        aggs += [
            F.count_if(flagged).alias(f"f{i}"),
            F.count_if(flagged & F.col("is_fraud")).alias(f"t{i}"),
        ]
    totals = feats.agg(*aggs)
    per_variant = F.explode(F.array(*[
        F.struct(F.lit(vid).alias("variant_id"), F.col(f"f{i}").alias("flagged"), F.col(f"t{i}").alias("true_pos"))
        for i, (vid, _) in enumerate(configs)
    ])).alias("v")
    out = totals.select("scored", "labelled", per_variant)
    flagged_c = F.col("v.flagged")
    tp = F.col("v.true_pos")
    fn = F.col("labelled") - tp
    return out.select(
        F.col("v.variant_id").alias("variant_id"),
        F.col("scored"),
        flagged_c.alias("flagged"),
        tp.alias("true_pos"),
        (flagged_c - tp).alias("false_pos"),
        fn.alias("false_neg"),
        F.try_divide(tp.cast("double"), flagged_c.cast("double")).alias("precision"),
        F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("recall"),
    )


def rescore_drift(stored: DataFrame, rescored: DataFrame) -> DataFrame:
    """Transactions whose stored score or reasons differ from a rescore.

    Stored: the earliest written row per id (ties to the larger score).
    New: the rescore of the lowest (partition, offset) record per id.
    """
    first_stored = stored.groupBy("transaction_id").agg(
        F.min_by(
            F.struct("risk_score", "fraud_detected", "fraud_reasons"),
            F.struct(F.col("detection_ts"), -F.col("risk_score")),
        ).alias("s")
    )
    first_new = rescored.groupBy("transaction_id").agg(
        F.min_by(
            F.struct("risk_score", "fraud_detected", "fraud_reasons"),
            F.struct(F.col("partition"), F.col("offset")),
        ).alias("n")
    )
    both = first_stored.join(first_new, "transaction_id")
    return both.where(
        (F.col("s.risk_score") != F.col("n.risk_score")) | (F.col("s.fraud_reasons") != F.col("n.fraud_reasons"))
    ).select(
        "transaction_id",
        F.col("s.risk_score").alias("stored_score"),
        F.col("n.risk_score").alias("new_score"),
        F.col("s.fraud_detected").alias("stored_detected"),
        F.col("n.fraud_detected").alias("new_detected"),
        F.col("s.fraud_reasons").alias("stored_reasons"),
        F.col("n.fraud_reasons").alias("new_reasons"),
    )


CANARY_ACCOUNT = "ACC_TEST_VALIDATION"
CANARY_ID = "canary"


def canary_row(txns: DataFrame) -> DataFrame:
    """One known-fraud payment for a fresh account, after everything in ``txns``.

    4999.99 USD online in Lagos, NG; stamped 1 ms after the table's latest
    event and given a ``seq`` above all others. Columns that no rule reads are null. Its expected score is 0.55,
    flagged, with reasons HIGH_AMOUNT:4999.99 and HIGH_RISK_COUNTRY:NG.
    """
    bounds = txns.agg((F.max("timestamp_ms") + 1).alias("timestamp_ms"), (F.max("seq") + 1).alias("seq"))
    place = F.struct(F.lit("NG").alias("country"), F.lit("Lagos").alias("city"), F.lit(6.5244).alias("latitude"), F.lit(3.3792).alias("longitude"))
    values = {"transaction_id": F.lit(CANARY_ID), "account_id": F.lit(CANARY_ACCOUNT), "amount": F.lit(4999.99), "currency": F.lit("USD"),
              "merchant_category": F.lit("online_retail"), "location": place, "is_fraud": F.lit(True), "fraud_pattern": F.lit("validation_test"),
              "timestamp_ms": F.col("timestamp_ms"), "seq": F.col("seq")}
    return bounds.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in txns.schema])


def canary_check(txns: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG, clock: Column | None = None) -> DataFrame:
    """The canary's row, scored in arrival order after the table's.

    Only its own account's history counts, so no other account is scored.
    """
    canary = canary_row(txns)
    own = txns.where(F.col("account_id") == F.lit(CANARY_ACCOUNT))
    rows = scoreable(flatten_location(own.unionByName(canary)))
    feats = skew_aware_arrival_features(rows, cfg)
    scored = conform_scored(score_features(feats, cfg, clock), keep=["seq"])
    last = scored.where(F.col("transaction_id") == F.lit(CANARY_ID))
    return last.select("account_id", "risk_score", "fraud_detected", "fraud_reasons",
                       "txn_count_lifetime", "avg_amount_lifetime")
