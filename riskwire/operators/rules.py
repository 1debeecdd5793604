"""The seven scoring rules, the score and the reasons, as column expressions.

Each rule reads feature columns (see ``features``) and yields a contribution
(0.0 when it does not fire) and a reason (null when it does not fire). They
are stateless and shared by batch and streaming scoring.

Numbers in reasons are rounded from the exact binary value, half to even, with
no thousands separators (``fixed_point``). Each condition, contribution and
reason is written as one SQL expression over the feature columns: the same
plan as the equivalent Column calls, built with one call instead of hundreds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, RuleConfig
from ..functions.numeric import fixed_point_sql, round_half_even

# Rule names in scoring order; the score adds contributions in this order.
RULE_NAMES: tuple[str, ...] = (
    "rule_high_amount",
    "rule_spend_deviation",
    "rule_high_risk_country",
    "rule_geo_velocity",
    "rule_cross_border",
    "rule_velocity",
    "rule_card_testing",
)


@dataclass(frozen=True)
class RuleOutput:
    """A rule's firing condition, contribution and (built on demand) reason."""

    fires_sql: str
    contribution_sql: str
    reason_sql: Callable[[], str]

    @property
    def fires(self) -> Column:
        return F.expr(f"coalesce({self.fires_sql}, false)")

    @property
    def contribution(self) -> Column:
        return F.expr(self.contribution_term)

    @property
    def contribution_term(self) -> str:
        return f"CASE WHEN coalesce({self.fires_sql}, false) THEN CAST({self.contribution_sql} AS DOUBLE) ELSE 0.0D END"

    @property
    def reason(self) -> Column:
        return F.expr(f"CASE WHEN coalesce({self.fires_sql}, false) THEN {self.reason_sql()} END")


def _d(x: float) -> str:
    """A double literal in SQL text."""
    return f"{float(x)!r}D"


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fixed(column: str, places: int) -> str:
    """SQL text of the fixed-point rendering of a feature column."""
    return fixed_point_sql(column, places)


def _risky(country: str, cfg: RuleConfig) -> str:
    if not cfg.high_risk_countries:
        return "false"
    return f"{country} IN ({', '.join(_q(c) for c in cfg.high_risk_countries)})"


def rule_high_amount(cfg: RuleConfig = DEFAULT_CONFIG) -> RuleOutput:
    thr = _d(cfg.high_amount_threshold)
    return RuleOutput(
        f"amount >= {thr}",
        f"least({_d(cfg.high_amount_cap)}, (amount - {thr}) / {_d(cfg.high_amount_divisor)})",
        lambda: f"concat('HIGH_AMOUNT:', {_fixed('amount', 2)})",
    )


def rule_spend_deviation(cfg: RuleConfig = DEFAULT_CONFIG) -> RuleOutput:
    return RuleOutput(
        f"prior_count >= {int(cfg.spend_min_history)} AND amount > avg_amount_prior * {_d(cfg.spend_multiplier)}",
        _d(cfg.spend_weight),
        lambda: (f"concat('SPEND_DEVIATION:', {_fixed('amount', 2)}, '_vs_avg_', "
                 f"{_fixed('avg_amount_prior', 2)})"),
    )


def rule_high_risk_country(cfg: RuleConfig = DEFAULT_CONFIG) -> RuleOutput:
    return RuleOutput(_risky("country", cfg), _d(cfg.country_weight),
                      lambda: "concat('HIGH_RISK_COUNTRY:', country)")


def moved_sql(cfg: RuleConfig = DEFAULT_CONFIG) -> str:
    """A country change from a usable previous row, forward in time, within the geo window."""
    return (
        "(prev_country IS NOT NULL AND prev_country != '' "
        "AND prev_timestamp_ms IS NOT NULL AND prev_timestamp_ms != 0 "
        "AND prev_latitude IS NOT NULL AND prev_country != country "
        f"AND dt_ms > 0 AND dt_ms < {int(cfg.geo_window_ms)})"
    )


def moved(cfg: RuleConfig = DEFAULT_CONFIG) -> Column:
    return F.expr(moved_sql(cfg))


def _geo_fires(cfg: RuleConfig) -> str:
    return f"({moved_sql(cfg)} AND speed_kmh > {_d(cfg.max_speed_kmh)})"


def rule_geo_velocity(cfg: RuleConfig = DEFAULT_CONFIG) -> RuleOutput:
    return RuleOutput(
        _geo_fires(cfg),
        _d(cfg.geo_weight),
        lambda: (
            "concat('GEO_VELOCITY:', prev_country, '->', country, ' dist=', "
            f"{_fixed('distance_km', 0)}, 'km time=', CAST(CAST(FLOOR(dt_ms / 60000) AS BIGINT) AS STRING), "
            f"'min implied_speed=', {_fixed('speed_kmh', 0)}, 'km/h')"
        ),
    )


def rule_cross_border(cfg: RuleConfig = DEFAULT_CONFIG) -> RuleOutput:
    fires = (f"{moved_sql(cfg)} AND NOT coalesce({_geo_fires(cfg)}, false) "
             f"AND ({_risky('prev_country', cfg)} OR {_risky('country', cfg)})")
    return RuleOutput(fires, _d(cfg.cross_border_weight),
                      lambda: "concat('CROSS_BORDER_RISK:', prev_country, '->', country)")


def rule_velocity(cfg: RuleConfig = DEFAULT_CONFIG, velocity: str = "velocity") -> RuleOutput:
    v = f"`{velocity}`"
    return RuleOutput(
        f"{v} >= {int(cfg.velocity_threshold)}",
        f"least({_d(cfg.velocity_cap)}, {_d(cfg.velocity_step)} * CAST({v} - {int(cfg.velocity_threshold)} + 1 AS DOUBLE))",
        lambda: f"concat('VELOCITY:', CAST({v} AS STRING), '_txns_in_5min')",
    )


def rule_card_testing(cfg: RuleConfig = DEFAULT_CONFIG, micro_count: str = "micro_count") -> RuleOutput:
    m = f"`{micro_count}`"
    return RuleOutput(f"{m} >= {int(cfg.card_test_count)}", _d(cfg.card_test_weight),
                      lambda: f"concat('CARD_TESTING:', CAST({m} AS STRING), '_micro_txns_in_10min')")


def all_rules(cfg: RuleConfig = DEFAULT_CONFIG, velocity: str = "velocity",
              micro_count: str = "micro_count") -> dict[str, RuleOutput]:
    return {
        "rule_high_amount": rule_high_amount(cfg),
        "rule_spend_deviation": rule_spend_deviation(cfg),
        "rule_high_risk_country": rule_high_risk_country(cfg),
        "rule_geo_velocity": rule_geo_velocity(cfg),
        "rule_cross_border": rule_cross_border(cfg),
        "rule_velocity": rule_velocity(cfg, velocity),
        "rule_card_testing": rule_card_testing(cfg, micro_count),
    }


def raw_score(rules: dict[str, RuleOutput]) -> Column:
    """0.0 plus every contribution, left to right in rule order, unclamped."""
    total = "0.0D"
    for name in RULE_NAMES:
        total = f"({total} + {rules[name].contribution_term})"
    return F.expr(total)


def apply_rules(features: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``risk_score``, ``fraud_detected`` and ``fraud_reasons`` to features.

    ``fraud_detected`` compares the unrounded sum with the alert threshold;
    ``risk_score`` is that sum rounded to 3 places. Reasons keep rule order
    and are an empty array when no rule fires.
    """
    rules = all_rules(cfg)
    raw = raw_score(rules)
    scored = features.withColumn("_raw_score", raw)
    return scored.select(
        "*",
        round_half_even("_raw_score", 3).alias("risk_score"),
        (F.col("_raw_score") >= F.lit(float(cfg.alert_threshold))).alias("fraud_detected"),
        F.array_compact(F.array(*[rules[n].reason for n in RULE_NAMES])).alias("fraud_reasons"),
        round_half_even("avg_amount_prior", 2).alias("avg_amount_lifetime"),
    ).drop("_raw_score")


def rule_columns(features: DataFrame, name: str, cfg: RuleConfig = DEFAULT_CONFIG) -> DataFrame:
    """One rule's ``contribution`` and ``reason`` for each feature row."""
    rule = all_rules(cfg)[name]
    return features.select("seq", rule.contribution.alias("contribution"), rule.reason.alias("reason"))


def rule_signals(features: DataFrame, cfg: RuleConfig = DEFAULT_CONFIG) -> DataFrame:
    """0/1 firing indicator per rule, named after the rules."""
    rules = all_rules(cfg)
    return features.select("*", *[rules[n].fires.cast("int").alias(n) for n in RULE_NAMES])
