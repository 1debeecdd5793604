"""Raw record parsing and dead letters against a Python reading of each value."""

import json

import pytest
from pyspark.sql import functions as F

from riskwire.session import read_table
from riskwire.sources.records import dead_letter_summary, dead_letters, parse_transactions

from .conftest import data_dir

REQUIRED = {
    "account_id": "str", "country": "str", "amount": "num", "latitude": "num", "longitude": "num",
    "timestamp_ms": "int",
}
STRING_FIELDS = ["transaction_id", "account_id", "card_id", "currency", "transaction_type", "merchant_id",
                 "merchant_name", "merchant_category", "country", "city", "event_time", "fraud_pattern",
                 "device_id", "ip_address", "session_id"]


def _type_ok(v, kind):
    if isinstance(v, bool):
        return False
    if kind == "str":
        return isinstance(v, str)
    if kind == "int":
        return isinstance(v, int)
    return isinstance(v, (int, float))


def classify(value):
    """(kind, parsed dict) for one raw value, by Python's json module."""
    if value is None or value == "":
        return "empty", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(obj.get(k) is None for k in REQUIRED):
        return "missing_field", None
    if not all(_type_ok(obj[k], t) for k, t in REQUIRED.items()):
        return "bad_type", None
    return None, obj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_dead_letters_split_records_like_python(spark, scale):
    raw = read_table(spark, data_dir(scale), "txn_records")
    records = {(r["partition"], r["offset"]): r["value"] for r in raw.select("partition", "offset", "value").collect()}
    expected = {k: classify(v) for k, v in records.items()}
    parsed = {(r["partition"], r["offset"]): r for r in parse_transactions(raw).collect()}
    dead = {(r["partition"], r["offset"]): r for r in dead_letters(raw).collect()}
    assert not set(parsed) & set(dead)
    assert set(parsed) | set(dead) == set(records)
    for key, (kind, obj) in expected.items():
        if kind is None:
            row = parsed[key]
            for f in STRING_FIELDS:
                want = obj.get(f)
                assert row[f] == (want if isinstance(want, str) else None), (key, f)
            assert row["amount"] == float(obj["amount"])
            assert row["timestamp_ms"] == obj["timestamp_ms"]
            want_fraud = obj.get("is_fraud")
            assert row["is_fraud"] == (want_fraud if isinstance(want_fraud, bool) else None)
        else:
            assert key in dead, (key, kind, records[key])
            assert dead[key]["error"].startswith(kind)
            assert dead[key]["value"] == records[key]


def test_dead_letter_summary_counts_kinds(spark):
    raw = read_table(spark, data_dir("odd"), "txn_records")
    values = {(r["partition"], r["offset"]): r["value"] for r in raw.select("partition", "offset", "value").collect()}
    want = {}
    for v in values.values():
        kind, _ = classify(v)
        if kind:
            want[kind] = want.get(kind, 0) + 1
    got = {r["error_kind"]: r["records"] for r in dead_letter_summary(raw).collect()}
    assert got == want


def test_hand_made_values(spark):
    # Values made up for the test: one of each kind of fault.
    good = {"account_id": "A1", "amount": 12.5, "country": "NG", "latitude": 6.5, "longitude": 3.3,
            "timestamp_ms": 1700000000000, "merchant_name": None, "city": "Łódź", "extra": 1}
    cases = [
        json.dumps(good),
        json.dumps({**good, "amount": "12.50"}),
        json.dumps({k: v for k, v in good.items() if k != "country"}),
        json.dumps({**good, "latitude": None}),
        json.dumps(good)[:-5],
        "",
        None,
        "[1, 2]",
        json.dumps({**good, "timestamp_ms": 1.5}),
        json.dumps({**good, "account_id": 7}),
    ]
    rows = [(0, i, "t", "k", v, None, []) for i, v in enumerate(cases)]
    raw = spark.createDataFrame(
        rows, "partition int, offset long, topic string, key string, value string, timestamp timestamp, "
              "headers array<struct<key:string,value:string>>")
    parsed = parse_transactions(raw).collect()
    assert [r["offset"] for r in parsed] == [0]
    assert parsed[0]["city"] == "Łódź" and parsed[0]["merchant_name"] is None
    kinds = {r["offset"]: r["error"].split(":")[0] for r in dead_letters(raw).collect()}
    assert kinds == {1: "bad_type", 2: "missing_field", 3: "missing_field", 4: "malformed", 5: "empty",
                     6: "empty", 7: "malformed", 8: "bad_type", 9: "bad_type"}
    assert raw.where(F.col("value").isNull()).count() == 1


# Made-up values around one valid record: what Python's strict parser takes or refuses.
GOOD = json.dumps({"account_id": "a", "country": "DE", "amount": 1.5, "latitude": 1.0, "longitude": 2, "timestamp_ms": 1700000000000})


@pytest.mark.parametrize("value,kind", [
    (GOOD + "\n", None), ("\t" + GOOD, None), (GOOD + GOOD, "malformed"), (GOOD + "," + GOOD, "malformed"), (GOOD + " junk }", "malformed"),
    (GOOD.replace('"', "'"), "malformed"), (GOOD.replace("1.5", "NaN"), "malformed"),
    (GOOD.replace("1700000000000", "1700000000000.0"), "bad_type"), ("[" + GOOD + "]", "malformed"), ("null", "malformed"),
    (GOOD + "] {}", "malformed"), (GOOD + "] , [" + GOOD, "malformed"), (GOOD + ',{"end mark":"1"}] {}', "malformed"), (GOOD + ',"value":' + GOOD, "malformed"), (GOOD + ',"x":{}', "malformed"), ("{}", "missing_field"),
])
def test_only_one_strict_json_object_is_valid(spark, value, kind):
    from riskwire.sources.records import with_validation

    assert with_validation(spark.createDataFrame([(value,)], "value string")).first()["error_kind"] == kind
