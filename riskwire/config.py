"""Rule settings shared by batch and streaming scoring.

Every threshold and weight the seven rules use lives in one frozen
``RuleConfig`` so a backtest can swap a whole configuration at once and the
rules themselves stay plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Countries whose payments are treated as high risk, matched exactly (case and
# spaces matter): Nigeria, Romania, Ukraine, Vietnam, Pakistan, North Korea,
# Iran, Syria.
HIGH_RISK_COUNTRIES: tuple[str, ...] = ("NG", "RO", "UA", "VN", "PK", "KP", "IR", "SY")

# Mean Earth radius in km used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Milliseconds per hour, used to turn a leg's duration into km/h.
MS_PER_HOUR = 3_600_000


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds, windows and weights of the seven scoring rules."""

    high_amount_threshold: float = 2000.0
    high_amount_divisor: float = 10000.0
    high_amount_cap: float = 0.4
    spend_multiplier: float = 5.0
    spend_min_history: int = 5
    spend_weight: float = 0.2
    high_risk_countries: tuple[str, ...] = field(default=HIGH_RISK_COUNTRIES)
    country_weight: float = 0.25
    max_speed_kmh: float = 900.0
    geo_window_ms: int = 1_800_000
    geo_weight: float = 0.6
    cross_border_weight: float = 0.3
    velocity_window_ms: int = 300_000
    velocity_threshold: int = 10
    velocity_step: float = 0.1
    velocity_cap: float = 0.5
    micro_amount: float = 2.0
    card_test_count: int = 5
    card_test_weight: float = 0.5
    buffer_cap: int = 50
    alert_threshold: float = 0.5
    idle_ttl_ms: int = 86_400_000

    def with_overrides(self, **overrides) -> "RuleConfig":
        """Copy of this config with the given settings replaced."""
        if "high_risk_countries" in overrides and overrides["high_risk_countries"] is not None:
            overrides["high_risk_countries"] = tuple(overrides["high_risk_countries"])
        return replace(self, **{k: v for k, v in overrides.items() if v is not None})

    @property
    def fold_key(self) -> tuple[int, int, float]:
        """The settings the arrival-order buffer depends on."""
        return (int(self.velocity_window_ms), int(self.buffer_cap), float(self.micro_amount))


DEFAULT_CONFIG = RuleConfig()
