"""Split running totals against plain addition in order, bit for bit."""

import random

import pytest
from pyspark.sql import functions as F

from riskwire.operators.ordered_totals import ordered_totals
from riskwire.operators.scoring import score_transactions, score_transactions_arrival
from riskwire.session import read_table

from .conftest import data_dir


@pytest.mark.parametrize("part_rows", [1, 7, 60])
def test_totals_equal_in_order_addition(spark, part_rows):
    rng = random.Random(part_rows)
    draws = {
        "cents": lambda: rng.randrange(1, 950_000) / 100,
        # Halfway amounts: a large start, then odd halves and quarters of its last bit.
        "halves": lambda: rng.choice([0.5, 1.5, 1.0, 2.5, 0.25, 0.75, 3.0]),
        "signed": lambda: rng.choice([-1, 1, 1]) * rng.random() * 10 ** rng.randrange(-3, 6),
    }
    rows, expected = [], {}
    for account, draw in draws.items():
        total = 0.0
        for k in range(900):
            amount = 2.0 ** 52 + 1 if account == "halves" and k == 0 else draw()
            seq = len(expected)
            rows.append((account, seq, amount))
            expected[seq] = total
            total += amount
    txns = spark.createDataFrame(rows + rows[:50], "account_id string, seq long, amount double")
    got = ordered_totals(txns, F.floor(F.col("seq") / 100), ["seq"], part_rows).collect()
    assert len(got) == len(expected)
    assert {r["seq"]: r["amount_total_prior"] for r in got} == expected


@pytest.mark.parametrize("score", [score_transactions, score_transactions_arrival])
def test_account_size_changes_no_score(spark, score):
    txns = read_table(spark, data_dir("sf0.01"), "card_txns")
    clock = F.lit(0).cast("long")
    whole = score(txns, clock=clock, hot_rows=None)
    split = score(txns, clock=clock, hot_rows=0)
    assert sorted(split.collect()) == sorted(whole.collect())
