"""DuckDB SQL stating what some queries return.

Each statement runs over the tables registered as views under their own
names (``txn_records``, ``card_txns``, ``risk_scores``, ``offset_commits``).
Tests compare the Spark queries with these results.
"""

from ..config import EARTH_RADIUS_KM, HIGH_RISK_COUNTRIES

# Per country: rows, flagged rows, mean score over integer thousandths
# rounded half up.
FRAUD_BY_COUNTRY_SQL = """
SELECT country, count(*) AS total,
       count(*) FILTER (WHERE fraud_detected) AS fraud_count,
       ((2 * sum(CAST(round(risk_score * 1000) AS BIGINT)) + count(*)) // (2 * count(*))) / 1000.0 AS avg_risk
FROM risk_scores GROUP BY country
"""

ACCOUNT_RISK_PROFILE_SQL = """
SELECT account_id, count(*) AS total_txns,
       count(*) FILTER (WHERE fraud_detected) AS fraud_txns, max(risk_score) AS peak_risk
FROM risk_scores GROUP BY account_id HAVING count(*) FILTER (WHERE fraud_detected) > 0
"""

RECENT_FRAUD_SQL = """
SELECT transaction_id, account_id, amount, country, risk_score, fraud_reasons, detection_ts
FROM risk_scores WHERE fraud_detected
ORDER BY detection_ts DESC, transaction_id ASC LIMIT 20
"""

TOP_RISKY_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY peak_risk DESC, fraud_txns DESC, account_id) AS INTEGER) AS rank,
       account_id, peak_risk, fraud_txns, total_txns
FROM (SELECT account_id, max(risk_score) AS peak_risk,
             count(*) FILTER (WHERE fraud_detected) AS fraud_txns, count(*) AS total_txns
      FROM risk_scores GROUP BY account_id)
ORDER BY rank LIMIT 20
"""

# Cards count at a merchant if they paid there before their first fraud.
COMPROMISED_MERCHANTS_SQL = """
WITH firsts AS (SELECT card_id, min(timestamp_ms) AS first_fraud FROM card_txns WHERE is_fraud GROUP BY card_id),
visits AS (SELECT DISTINCT merchant_id, t.card_id, first_fraud FROM card_txns t LEFT JOIN firsts f ON t.card_id = f.card_id
           WHERE NOT is_fraud AND (first_fraud IS NULL OR timestamp_ms < first_fraud)),
everywhere AS (SELECT count(DISTINCT card_id) FILTER (WHERE first_fraud IS NOT NULL) / count(DISTINCT card_id) AS overall_share FROM visits)
SELECT merchant_id, count(*) AS cards, count(first_fraud) AS later_defrauded, count(first_fraud) / count(*) AS share,
       any_value(overall_share) AS overall_share, count(first_fraud) / count(*) / nullif(any_value(overall_share), 0) AS lift
FROM visits, everywhere GROUP BY merchant_id
"""

# A pause of more than half an hour between an account's alerts starts a case.
ALERT_CASES_SQL = """
WITH flagged AS (
  SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY account_id ORDER BY timestamp_ms) AS pause
  FROM risk_scores WHERE fraud_detected),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause > 1800000) OVER (
    PARTITION BY account_id ORDER BY timestamp_ms RANGE UNBOUNDED PRECEDING) AS n
  FROM flagged)
SELECT account_id, min(timestamp_ms) AS first_timestamp_ms, max(timestamp_ms) AS last_timestamp_ms,
       count(DISTINCT transaction_id) AS alerts, count(DISTINCT card_id) AS cards, max(risk_score) AS peak_risk,
       list_sort(list_distinct(flatten(list(list_transform(fraud_reasons, lambda r: split_part(r, ':', 1)))))) AS reason_codes,
       list_sort(list(DISTINCT country)) AS countries
FROM numbered GROUP BY account_id, n
"""

REJECTED_TRANSACTIONS_SQL = """
SELECT DISTINCT *, list_filter([
  CASE WHEN location.country IS NULL THEN 'country' END,
  CASE WHEN location.latitude IS NULL THEN 'latitude' END,
  CASE WHEN location.longitude IS NULL THEN 'longitude' END], lambda x: x IS NOT NULL) AS missing
FROM card_txns
WHERE location.country IS NULL OR location.latitude IS NULL OR location.longitude IS NULL
"""

CONFUSION_MATRIX_SQL = """
SELECT l.is_fraud, l.fraud_detected, count(s.transaction_id) AS rows
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS l(is_fraud, fraud_detected)
LEFT JOIN risk_scores s ON s.is_fraud = l.is_fraud AND s.fraud_detected = l.fraud_detected
GROUP BY l.is_fraud, l.fraud_detected
"""

PATTERN_COUNTS_SQL = """
SELECT fraud_pattern, count(*) AS rows FROM card_txns WHERE is_fraud GROUP BY fraud_pattern
"""

STORED_DETECTION_BY_PATTERN_SQL = """
SELECT fraud_pattern, count(*) AS labelled, count(*) FILTER (WHERE fraud_detected) AS flagged,
       count(*) FILTER (WHERE fraud_detected) / count(*) AS recall
FROM risk_scores WHERE is_fraud GROUP BY fraud_pattern
"""

REASON_PRECISION_SQL = """
WITH codes AS (
  SELECT DISTINCT rid, is_fraud, split_part(reason, ':', 1) AS code
  FROM (SELECT row_number() OVER () AS rid, is_fraud, unnest(fraud_reasons) AS reason FROM risk_scores)
)
SELECT code, count(*) AS rows, count(*) FILTER (WHERE is_fraud) AS fraud_rows,
       count(*) FILTER (WHERE is_fraud) / count(*) AS precision
FROM codes GROUP BY code
"""

COUNTRY_PAIR_FLAGS_SQL = """
WITH r AS (SELECT unnest(fraud_reasons) AS reason FROM risk_scores),
     f AS (SELECT split_part(reason, ':', 1) AS kind,
                  substr(reason, strpos(reason, ':') + 1) AS rest
           FROM r WHERE starts_with(reason, 'GEO_VELOCITY:') OR starts_with(reason, 'CROSS_BORDER_RISK:'))
SELECT kind, split_part(rest, '->', 1) AS from_country,
       split_part(substr(rest, strpos(rest, '->') + 2), ' ', 1) AS to_country,
       count(*) AS flags
FROM f GROUP BY ALL
"""

ALERT_THRESHOLD_CURVE_SQL = """
WITH k AS (SELECT range AS k FROM range(1, 51)),
     s AS (SELECT CAST(round(risk_score * 1000) AS BIGINT) AS milli, is_fraud FROM risk_scores)
SELECT k / 20.0 AS threshold,
       count(s.milli) AS flagged,
       count(s.milli) FILTER (WHERE s.is_fraud) AS true_pos,
       CASE WHEN count(s.milli) = 0 THEN NULL
            ELSE count(s.milli) FILTER (WHERE s.is_fraud) / count(s.milli) END AS precision,
       CASE WHEN (SELECT count(*) FROM risk_scores WHERE is_fraud) = 0 THEN NULL
            ELSE count(s.milli) FILTER (WHERE s.is_fraud) / (SELECT count(*) FROM risk_scores WHERE is_fraud) END AS recall
FROM k LEFT JOIN s ON s.milli >= 50 * k.k
GROUP BY k ORDER BY k
"""

MERGE_SCORES_TABLE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY detection_ts DESC, risk_score DESC) AS rn
  FROM risk_scores) WHERE rn = 1
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY seq) AS rn FROM card_txns) WHERE rn = 1
"""

FLATTEN_LOCATION_SQL = """
SELECT * EXCLUDE (location), location.country AS country, location.city AS city,
       location.latitude AS latitude, location.longitude AS longitude
FROM card_txns
"""

WITH_EVENT_TIME_SQL = """
SELECT seq, timestamp_ms, make_timestamp(coalesce(timestamp_ms, 0) * 1000) AS event_ts,
       strftime(make_timestamp(coalesce(timestamp_ms, 0) * 1000), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN coalesce(timestamp_ms, 0) % 1000 <> 0
               THEN '.' || lpad(CAST(coalesce(timestamp_ms, 0) % 1000 AS VARCHAR), 3, '0') || '000' ELSE '' END
       || '+00:00' AS event_time_iso
FROM card_txns
"""

# Scoreable rows of the transaction table, stored copies once.
_SCOREABLE = """
scoreable AS (
  SELECT DISTINCT seq, account_id, amount, location.country AS country, location.latitude AS latitude,
         location.longitude AS longitude, timestamp_ms
  FROM card_txns
  WHERE location.country IS NOT NULL AND location.latitude IS NOT NULL AND location.longitude IS NOT NULL)
"""

LIFETIME_COUNT_SQL = f"""
WITH {_SCOREABLE}
SELECT seq, account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY timestamp_ms, seq) AS txn_count_lifetime
FROM scoreable
"""

PREVIOUS_LOCATION_SQL = f"""
WITH {_SCOREABLE}
SELECT seq, account_id,
       lag(country) OVER w AS prev_country, lag(latitude) OVER w AS prev_latitude,
       lag(longitude) OVER w AS prev_longitude, lag(timestamp_ms) OVER w AS prev_timestamp_ms
FROM scoreable WINDOW w AS (PARTITION BY account_id ORDER BY timestamp_ms, seq)
"""

TRAILING_COUNT_SQL = f"""
WITH {_SCOREABLE}
SELECT a.seq, CAST(least(50, count(b.seq)) AS INTEGER) AS velocity
FROM scoreable a LEFT JOIN scoreable b
  ON b.account_id = a.account_id AND b.timestamp_ms >= a.timestamp_ms - 300000
 AND (b.timestamp_ms < a.timestamp_ms OR (b.timestamp_ms = a.timestamp_ms AND b.seq < a.seq))
GROUP BY a.seq
"""

TRAILING_MICRO_COUNT_SQL = f"""
WITH {_SCOREABLE},
recent AS (
  SELECT a.seq, b.amount,
         row_number() OVER (PARTITION BY a.seq ORDER BY b.timestamp_ms DESC, b.seq DESC) AS k
  FROM scoreable a JOIN scoreable b
    ON b.account_id = a.account_id AND b.timestamp_ms >= a.timestamp_ms - 300000
   AND (b.timestamp_ms < a.timestamp_ms OR (b.timestamp_ms = a.timestamp_ms AND b.seq < a.seq)))
SELECT s.seq, CAST(count(r.amount) FILTER (WHERE r.k <= 50 AND r.amount < 2.0) AS INTEGER) AS micro_count
FROM scoreable s LEFT JOIN recent r ON r.seq = s.seq
GROUP BY s.seq
"""

# printf rounds the exact binary value half to even, as the library does.
LIFETIME_AVERAGE_SQL = f"""
WITH {_SCOREABLE},
prior AS (
  SELECT seq, account_id, amount, sum(amount) OVER w AS total, count(*) OVER w AS n
  FROM scoreable
  WINDOW w AS (PARTITION BY account_id ORDER BY timestamp_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
averaged AS (SELECT seq, account_id, CASE WHEN n > 0 THEN total / n ELSE amount END AS avg_amount_prior FROM prior)
SELECT seq, account_id, avg_amount_prior, CAST(printf('%.2f', avg_amount_prior) AS DOUBLE) AS avg_amount_lifetime
FROM averaged
"""

TRAVEL_LEGS_SQL = f"""
WITH {_SCOREABLE},
legs AS (
  SELECT seq, timestamp_ms, latitude, longitude,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, lag(timestamp_ms) OVER w AS pts
  FROM scoreable WINDOW w AS (PARTITION BY account_id ORDER BY timestamp_ms, seq)),
measured AS (
  SELECT seq, timestamp_ms - pts AS dt_ms,
         sin(radians(latitude - plat) / 2) AS a, sin(radians(longitude - plon) / 2) AS b, plat, latitude
  FROM legs),
km AS (
  SELECT seq, dt_ms,
         {2 * EARTH_RADIUS_KM!r} * asin(least(1.0, sqrt(a * a + cos(radians(plat)) * cos(radians(latitude)) * (b * b))))
           AS distance_km
  FROM measured)
SELECT seq, dt_ms, distance_km, CASE WHEN dt_ms > 0 THEN distance_km / (dt_ms / 3600000.0) END AS speed_kmh
FROM km
"""

RULE_HIGH_AMOUNT_SQL = f"""
WITH {_SCOREABLE}
SELECT seq,
       CASE WHEN amount >= 2000 THEN least(0.4, (amount - 2000.0) / 10000.0) ELSE CAST(0.0 AS DOUBLE) END
         AS contribution,
       CASE WHEN amount >= 2000 THEN 'HIGH_AMOUNT:' || printf('%.2f', amount) END AS reason
FROM scoreable
"""

_HIGH_RISK_LIST = ", ".join(f"'{c}'" for c in HIGH_RISK_COUNTRIES)

RULE_HIGH_RISK_COUNTRY_SQL = f"""
WITH {_SCOREABLE}
SELECT seq,
       CASE WHEN country IN ({_HIGH_RISK_LIST}) THEN CAST(0.25 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS contribution,
       CASE WHEN country IN ({_HIGH_RISK_LIST}) THEN 'HIGH_RISK_COUNTRY:' || country END AS reason
FROM scoreable
"""

# Event-time features and the seven rules as SQL steps; each rule query,
# the score and the reasons select from ``rules``.
_RULES = f"""
{_SCOREABLE},
ordered AS (
  SELECT *, sum(amount) OVER wp AS total_prior, count(*) OVER wp AS prior_count,
         lag(country) OVER w AS prev_country, lag(latitude) OVER w AS prev_latitude,
         lag(longitude) OVER w AS prev_longitude, lag(timestamp_ms) OVER w AS prev_ts
  FROM scoreable
  WINDOW w AS (PARTITION BY account_id ORDER BY timestamp_ms, seq),
         wp AS (PARTITION BY account_id ORDER BY timestamp_ms, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
recent AS (
  SELECT a.seq, b.amount,
         row_number() OVER (PARTITION BY a.seq ORDER BY b.timestamp_ms DESC, b.seq DESC) AS k
  FROM scoreable a JOIN scoreable b
    ON b.account_id = a.account_id AND b.timestamp_ms >= a.timestamp_ms - 300000
   AND (b.timestamp_ms < a.timestamp_ms OR (b.timestamp_ms = a.timestamp_ms AND b.seq < a.seq))),
window_counts AS (
  SELECT s.seq, CAST(least(50, count(r.amount)) AS INTEGER) AS velocity,
         CAST(count(r.amount) FILTER (WHERE r.k <= 50 AND r.amount < 2.0) AS INTEGER) AS micro_count
  FROM scoreable s LEFT JOIN recent r ON r.seq = s.seq GROUP BY s.seq),
halves AS (
  SELECT o.*, t.velocity, t.micro_count,
         CASE WHEN o.prior_count > 0 THEN o.total_prior / o.prior_count ELSE o.amount END AS avg_prior,
         o.timestamp_ms - o.prev_ts AS dt_ms,
         sin(radians(o.latitude - o.prev_latitude) / 2) AS ha, sin(radians(o.longitude - o.prev_longitude) / 2) AS hb
  FROM ordered o JOIN window_counts t USING (seq)),
legs AS (
  SELECT *, {2 * EARTH_RADIUS_KM!r} * asin(least(1.0, sqrt(ha * ha + cos(radians(prev_latitude))
              * cos(radians(latitude)) * (hb * hb)))) AS distance_km
  FROM halves),
moves AS (
  SELECT *, CASE WHEN dt_ms > 0 THEN distance_km / (dt_ms / 3600000.0) END AS speed_kmh,
         coalesce(prev_ts IS NOT NULL AND prev_country <> '' AND prev_ts <> 0 AND prev_latitude IS NOT NULL
                  AND prev_country <> country AND dt_ms > 0 AND dt_ms < 1800000, false) AS moved
  FROM legs),
flags AS (
  SELECT *, amount >= 2000 AS f1, prior_count >= 5 AND amount > 5.0 * avg_prior AS f2,
         country IN ({{risky}}) AS f3, moved AND coalesce(speed_kmh > 900, false) AS f4,
         velocity >= 10 AS f6, micro_count >= 5 AS f7
  FROM moves),
rules AS (
  SELECT seq,
    CASE WHEN f1 THEN least(0.4, (amount - 2000.0) / 10000.0) ELSE 0.0::DOUBLE END AS c1,
    CASE WHEN f1 THEN 'HIGH_AMOUNT:' || printf('%.2f', amount) END AS r1,
    CASE WHEN f2 THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END AS c2,
    CASE WHEN f2 THEN 'SPEND_DEVIATION:' || printf('%.2f', amount) || '_vs_avg_' || printf('%.2f', avg_prior) END AS r2,
    CASE WHEN f3 THEN 0.25::DOUBLE ELSE 0.0::DOUBLE END AS c3,
    CASE WHEN f3 THEN 'HIGH_RISK_COUNTRY:' || country END AS r3,
    CASE WHEN f4 THEN 0.6::DOUBLE ELSE 0.0::DOUBLE END AS c4,
    CASE WHEN f4 THEN 'GEO_VELOCITY:' || prev_country || '->' || country || ' dist=' || printf('%.0f', distance_km)
         || 'km time=' || CAST(dt_ms // 60000 AS VARCHAR) || 'min implied_speed=' || printf('%.0f', speed_kmh)
         || 'km/h' END AS r4,
    CASE WHEN moved AND NOT f4 AND (prev_country IN ({{risky}}) OR country IN ({{risky}}))
         THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END AS c5,
    CASE WHEN moved AND NOT f4 AND (prev_country IN ({{risky}}) OR country IN ({{risky}}))
         THEN 'CROSS_BORDER_RISK:' || prev_country || '->' || country END AS r5,
    CASE WHEN f6 THEN least(0.5, 0.1::DOUBLE * CAST(velocity - 9 AS DOUBLE)) ELSE 0.0::DOUBLE END AS c6,
    CASE WHEN f6 THEN 'VELOCITY:' || CAST(velocity AS VARCHAR) || '_txns_in_5min' END AS r6,
    CASE WHEN f7 THEN 0.5::DOUBLE ELSE 0.0::DOUBLE END AS c7,
    CASE WHEN f7 THEN 'CARD_TESTING:' || CAST(micro_count AS VARCHAR) || '_micro_txns_in_10min' END AS r7
  FROM flags)
""".replace("{risky}", ", ".join(f"'{c}'" for c in HIGH_RISK_COUNTRIES))


def _rule_sql(k: int) -> str:
    return f"WITH {_RULES} SELECT seq, c{k} AS contribution, r{k} AS reason FROM rules"


RISK_SCORE_SQL = f"""
WITH {_RULES},
summed AS (SELECT seq, (((((((0.0::DOUBLE + c1) + c2) + c3) + c4) + c5) + c6) + c7) AS raw FROM rules)
SELECT seq, CAST(printf('%.3f', raw) AS DOUBLE) AS risk_score, raw >= 0.5 AS fraud_detected FROM summed
"""

FRAUD_REASONS_SQL = f"""
WITH {_RULES}
SELECT seq, list_filter([r1, r2, r3, r4, r5, r6, r7], lambda x: x IS NOT NULL) AS fraud_reasons FROM rules
"""

# Valid raw records (distinct copies once) with the fields the topic reports use.
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_REQUIRED = ("account_id", "amount", "country", "latitude", "longitude", "timestamp_ms")
_TYPED = f"""json_type("value", '$.account_id') = 'VARCHAR' AND json_type("value", '$.country') = 'VARCHAR'
    AND json_type("value", '$.amount') IN {_NUMBER} AND json_type("value", '$.latitude') IN {_NUMBER}
    AND json_type("value", '$.longitude') IN {_NUMBER}
    AND json_type("value", '$.timestamp_ms') IN ('BIGINT', 'UBIGINT')"""
_PARSED = f"""
raw AS (SELECT DISTINCT "partition", "offset", "value" FROM txn_records),
checked AS (SELECT *, CASE WHEN coalesce(json_valid("value"), false) THEN "value" END AS j FROM raw),
valid AS (
  SELECT "partition", "offset", "value" FROM checked
  WHERE json_type(j) = 'OBJECT' AND {_TYPED.replace('"value"', 'j')}),
parsed AS (
  SELECT "partition", "offset", "value" ->> '$.account_id' AS account_id,
         CAST(json_extract("value", '$.timestamp_ms') AS BIGINT) AS timestamp_ms,
         CASE WHEN json_type("value", '$.transaction_id') = 'VARCHAR' THEN "value" ->> '$.transaction_id' END
           AS transaction_id
  FROM valid)
"""

_TEXT_FIELDS = ("transaction_id", "account_id", "card_id", "currency", "transaction_type", "merchant_id",
                "merchant_name", "merchant_category", "country", "city")
_TAIL_TEXT_FIELDS = ("fraud_pattern", "device_id", "ip_address", "session_id")


def _text(field: str) -> str:
    return f"""CASE WHEN json_type("value", '$.{field}') = 'VARCHAR' THEN "value" ->> '$.{field}' END AS {field}"""


def _double(field: str) -> str:
    return f"""CAST(json_extract("value", '$.{field}') AS DOUBLE) AS {field}"""


PARSE_TRANSACTIONS_SQL = f"""
WITH {_PARSED}
SELECT CAST("partition" AS INTEGER) AS "partition", "offset",
       {", ".join(_text(f) for f in _TEXT_FIELDS[:3])},
       {_double("amount")},
       {", ".join(_text(f) for f in _TEXT_FIELDS[3:])},
       {_double("latitude")}, {_double("longitude")},
       CAST(json_extract("value", '$.timestamp_ms') AS BIGINT) AS timestamp_ms,
       {_text("event_time")},
       CASE WHEN json_type("value", '$.is_fraud') = 'BOOLEAN' THEN CAST(json_extract("value", '$.is_fraud') AS BOOLEAN)
       END AS is_fraud,
       {", ".join(_text(f) for f in _TAIL_TEXT_FIELDS)}
FROM valid
"""

_MISSING = " OR ".join(f"""coalesce(json_type(j, '$.{f}'), 'NULL') = 'NULL'""" for f in _REQUIRED)

# DuckDB evaluates every CASE branch, so JSON functions only see text that parses (j).
DEAD_LETTER_SUMMARY_SQL = f"""
WITH raw AS (SELECT DISTINCT "partition", "offset", "value" FROM txn_records),
checked AS (
  SELECT "value", CASE WHEN coalesce(json_valid("value"), false) THEN "value" END AS j FROM raw),
objects AS (
  SELECT "value", CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM checked),
kinds AS (
  SELECT CASE
    WHEN "value" IS NULL OR "value" = '' THEN 'empty'
    WHEN j IS NULL THEN 'malformed'
    WHEN {_MISSING} THEN 'missing_field'
    WHEN NOT ({_TYPED.replace('"value"', 'j')}) THEN 'bad_type'
  END AS error_kind
  FROM objects)
SELECT error_kind, count(*) AS records FROM kinds WHERE error_kind IS NOT NULL GROUP BY error_kind
"""

BUSIEST_ACCOUNTS_SQL = f"""
WITH {_PARSED},
counted AS (
  SELECT account_id, count(*) AS records, min(timestamp_ms) AS first_ts, max(timestamp_ms) AS last_ts
  FROM parsed GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY records DESC, account_id) AS INTEGER) AS rank,
       account_id, records, first_ts, last_ts
FROM counted ORDER BY records DESC, account_id LIMIT 10
"""

LATE_ROW_REPORT_SQL = f"""
WITH {_PARSED},
seen AS (
  SELECT "partition", timestamp_ms,
         max(timestamp_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM parsed)
SELECT "partition", count(*) AS records,
       count(*) FILTER (WHERE prior_max - timestamp_ms > 10000) AS late_records,
       CAST(coalesce(max(prior_max - timestamp_ms) FILTER (WHERE prior_max - timestamp_ms > 10000), 0) AS BIGINT)
         AS max_lateness_ms
FROM seen GROUP BY "partition"
"""

REDELIVERY_REPORT_SQL = f"""
WITH {_PARSED}
SELECT transaction_id, count(*) AS deliveries, min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(DISTINCT "partition") AS INTEGER) AS partitions
FROM parsed WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""

SCORING_BACKLOG_SQL = f"""
WITH {_PARSED},
waiting AS (
  SELECT count(*) AS backlog FROM parsed p
  WHERE NOT EXISTS (SELECT 1 FROM risk_scores s WHERE s.transaction_id = p.transaction_id))
SELECT backlog, CASE WHEN backlog <= 1000 THEN 'PASS' WHEN backlog <= 10000 THEN 'WARN' ELSE 'FAIL' END AS status
FROM waiting
"""

READ_SCORES_SNAPSHOT_SQL = "SELECT * FROM risk_scores"

SCORED_VIEW_SQL = "SELECT * FROM risk_scores"

ALERT_COUNTS_PER_MINUTE_SQL = """
SELECT make_timestamp((timestamp_ms // 60000) * 60000 * 1000) AS window_start,
       count(*) AS scored, count(*) FILTER (WHERE fraud_detected) AS alerts
FROM risk_scores GROUP BY timestamp_ms // 60000
"""

_POSITIONS = """
positions AS (
  SELECT group_id, "partition",
         arg_max(committed_offset, (commit_ts, committed_offset)) AS position
  FROM offset_commits GROUP BY group_id, "partition"),
records AS (SELECT DISTINCT "partition", "offset", "key", "value", "timestamp" FROM txn_records)
"""

RESTART_BACKLOG_RECORDS_SQL = f"""
WITH {_POSITIONS}
SELECT r."partition", r."offset", r."key", r."value", r."timestamp"
FROM records r LEFT JOIN (SELECT * FROM positions WHERE group_id = 'risk-scorer') p USING ("partition")
WHERE p.position IS NULL OR r."offset" >= p.position
"""

CONSUMER_LAG_SQL = f"""
WITH {_POSITIONS},
groups AS (SELECT DISTINCT group_id FROM offset_commits),
parts AS (SELECT DISTINCT "partition" FROM records),
grid AS (SELECT g.group_id, p."partition", pos.position
         FROM groups g, parts p
         LEFT JOIN positions pos ON pos.group_id = g.group_id AND pos."partition" = p."partition"),
behind AS (SELECT grid.group_id, grid."partition", count(r."offset") AS n
           FROM grid LEFT JOIN records r
             ON r."partition" = grid."partition" AND (grid.position IS NULL OR r."offset" >= grid.position)
           GROUP BY grid.group_id, grid."partition")
SELECT group_id, CAST(sum(n) AS BIGINT) AS lag, CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS partitions_behind,
       CASE WHEN sum(n) <= 1000 THEN 'PASS' WHEN sum(n) <= 10000 THEN 'WARN' ELSE 'FAIL' END AS status
FROM behind GROUP BY group_id
"""

ORACLE_SQL: dict[str, str] = {
    "alert_cases": ALERT_CASES_SQL,
    "rejected_transactions": REJECTED_TRANSACTIONS_SQL,
    "fraud_by_country": FRAUD_BY_COUNTRY_SQL,
    "account_risk_profile": ACCOUNT_RISK_PROFILE_SQL,
    "recent_fraud": RECENT_FRAUD_SQL,
    "top_risky_accounts": TOP_RISKY_ACCOUNTS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "pattern_counts": PATTERN_COUNTS_SQL,
    "stored_detection_by_pattern": STORED_DETECTION_BY_PATTERN_SQL,
    "reason_precision": REASON_PRECISION_SQL,
    "country_pair_flags": COUNTRY_PAIR_FLAGS_SQL,
    "alert_threshold_curve": ALERT_THRESHOLD_CURVE_SQL,
    "merge_scores_table": MERGE_SCORES_TABLE_SQL,
    "compromised_merchants": COMPROMISED_MERCHANTS_SQL,
    "load_scores_table_job": READ_SCORES_SNAPSHOT_SQL,
    "dedupe_transactions": DEDUPE_TRANSACTIONS_SQL,
    "flatten_location": FLATTEN_LOCATION_SQL,
    "with_event_time": WITH_EVENT_TIME_SQL,
    "lifetime_count": LIFETIME_COUNT_SQL,
    "previous_location": PREVIOUS_LOCATION_SQL,
    "trailing_count": TRAILING_COUNT_SQL,
    "read_scores_snapshot": READ_SCORES_SNAPSHOT_SQL,
    "scored_view_sql": SCORED_VIEW_SQL,
    "restart_backlog_records": RESTART_BACKLOG_RECORDS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "trailing_micro_count": TRAILING_MICRO_COUNT_SQL,
    "lifetime_average": LIFETIME_AVERAGE_SQL,
    "travel_legs": TRAVEL_LEGS_SQL,
    "rule_high_amount": RULE_HIGH_AMOUNT_SQL,
    "rule_high_risk_country": RULE_HIGH_RISK_COUNTRY_SQL,
    "rule_spend_deviation": _rule_sql(2),
    "rule_geo_velocity": _rule_sql(4),
    "rule_cross_border": _rule_sql(5),
    "rule_velocity": _rule_sql(6),
    "rule_card_testing": _rule_sql(7),
    "risk_score": RISK_SCORE_SQL,
    "fraud_reasons": FRAUD_REASONS_SQL,
    "busiest_accounts": BUSIEST_ACCOUNTS_SQL,
    "late_row_report": LATE_ROW_REPORT_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "parse_transactions": PARSE_TRANSACTIONS_SQL,
    "dead_letter_summary": DEAD_LETTER_SUMMARY_SQL,
    "scoring_backlog": SCORING_BACKLOG_SQL,
}
