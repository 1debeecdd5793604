"""Exact decimal rounding and formatting of doubles as column expressions.

Scores, averages and reason texts must round the *exact binary value* of a
double half-to-even, the way Python's ``round(x, n)`` and ``f"{x:.nf}"`` do.
Spark's ``round``/``bround`` round the shortest decimal form instead (so
``2.675`` becomes 2.68, not 2.67), which disagrees on apparent ties.

The helpers here compute ``x * 10**n`` together with its exact rounding error
(Dekker's error-free product), so the tie decision is made on the exact value
while everything stays a JVM-side expression inside whole-stage codegen. They
are written as one SQL expression each, which is also far cheaper to build
than the same tree assembled call by call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import EARTH_RADIUS_KM

# Veltkamp splitter for doubles: 2**27 + 1.
_SPLITTER = "134217729.0D"


def _ref(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _scaled_integer_sql(x: str, places: int) -> str:
    """SQL for the integer nearest to ``x * 10**places`` (ties to even), decided exactly.

    The result is a double holding an integer value; ``x`` is assumed finite
    and small enough (|x| * 10**places < 2**52) for doubles to hold integers.
    ``p + err`` is the exact product (``x`` split into a 26-bit high part and
    the rest, so both partial products with the small integer scale are
    exact); ``frac - 0.5`` is exact, and when it is zero the sign of ``err``
    breaks the apparent tie.
    """
    s = f"{float(10 ** places)!r}D"
    a = f"CAST({x} AS DOUBLE)"
    p = f"({a} * {s})"
    c = f"({a} * {_SPLITTER})"
    hi = f"({c} - ({c} - {a}))"
    lo = f"({a} - {hi})"
    err = f"(({hi} * {s} - {p}) + {lo} * {s})"
    k = f"CAST(FLOOR({p}) AS DOUBLE)"
    diff = f"(({p} - {k}) - 0.5D)"
    up = (
        f"CASE WHEN {diff} > 0.0D THEN true WHEN {diff} < 0.0D THEN false "
        f"WHEN {err} > 0.0D THEN true WHEN {err} < 0.0D THEN false "
        f"ELSE pmod({k}, 2.0D) != 0.0D END"
    )
    return f"(CASE WHEN {up} THEN {k} + 1.0D ELSE {k} END)"


def round_half_even(column: str, places: int) -> Column:
    """``round(x, places)`` as Python computes it, for the named double column."""
    x = _ref(column)
    scale = f"{float(10 ** places)!r}D"
    return F.expr(f"CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) ELSE {_scaled_integer_sql(x, places)} / {scale} END")


def fixed_point(column: str, places: int) -> Column:
    """Text of the named column with ``places`` decimals, like ``f"{x:.{places}f}"``.

    No thousands separators and no exponent.
    """
    return F.expr(fixed_point_sql(column, places))


def fixed_point_sql(column: str, places: int) -> str:
    """SQL text of ``fixed_point``."""
    x = _ref(column)
    k = f"CAST({_scaled_integer_sql(f'ABS({x})', places)} AS DECIMAL(38,0))"
    if places == 0:
        digits = f"CAST({k} AS STRING)"
    else:
        div = f"CAST({10 ** places} AS DECIMAL(38,0))"
        digits = (
            f"concat(CAST(FLOOR({k} / {div}) AS STRING), '.', "
            f"lpad(CAST(CAST(pmod({k}, {div}) AS BIGINT) AS STRING), {places}, '0'))"
        )
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN {x} < 0.0D THEN concat('-', {digits}) ELSE {digits} END"
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    half_dphi = F.sin(F.radians(lat2 - lat1) / 2)
    half_dlmb = F.sin(F.radians(lon2 - lon1) / 2)
    h = half_dphi * half_dphi + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * (half_dlmb * half_dlmb)
    return F.lit(EARTH_RADIUS_KM * 2) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
