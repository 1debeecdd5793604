"""Chunked arrival-order folds for busy accounts against the sequential fold."""

import random

import pytest

from riskwire.operators.buffer import ArrivalBuffer
from riskwire.operators.hot_arrival import (
    carry_through,
    chunk_summary,
    skew_aware_arrival_features,
)
from riskwire.operators.scoring import prepare_table
from riskwire.session import read_table
from .conftest import data_dir


def _sequential(ts, amount, window_ms, cap, micro):
    buf = ArrivalBuffer(window_ms, cap, micro)
    return [(*buf.step(t, a), len(buf)) for t, a in zip(ts, amount)]


def _chunked(ts, amount, window_ms, cap, micro, bounds):
    state_ts, state_amount = [], []
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        part_ts, part_amount = ts[lo:hi], amount[lo:hi]
        buf = ArrivalBuffer(window_ms, cap, micro, state_ts, state_amount)
        out += [(*buf.step(t, a), len(buf)) for t, a in zip(part_ts, part_amount)]
        newest, first_max, end_ts, end_amount = chunk_summary(part_ts, part_amount, window_ms, cap, micro)
        state_ts, state_amount = carry_through(state_ts, state_amount, window_ms, cap, newest, first_max,
                                               end_ts, end_amount)
        assert (state_ts, state_amount) == (buf.ts, buf.amount)
    return out


@pytest.mark.parametrize("seed", range(40))
def test_carried_buffer_equals_sequential_fold(seed):
    rnd = random.Random(seed)
    window_ms, cap = rnd.choice([(300, 5), (300, 50), (1000, 8), (50, 3)])
    n = rnd.randint(1, 400)
    t = 0
    ts = []
    for _ in range(n):
        kind = rnd.random()
        if kind < 0.1:
            ts.append(t - rnd.randint(0, 5 * window_ms))  # late row
        elif kind < 0.15:
            ts.append(t + rnd.randint(0, 5 * window_ms))  # future-dated row
        else:
            t += rnd.randint(0, window_ms // 10)
            ts.append(t)
    amount = [rnd.choice([0.5, 1.99, 2.0, 25.0]) for _ in range(n)]
    cuts = sorted(rnd.sample(range(1, n), min(n - 1, rnd.randint(0, 12)))) if n > 1 else []
    bounds = [0, *cuts, n]
    assert _chunked(ts, amount, window_ms, cap, 2.0, bounds) == _sequential(ts, amount, window_ms, cap, 2.0)


def test_late_rows_between_chunks_keep_old_entries():
    # A run of late rows is appended and then pruned; the entries before it
    # outlive more than cap arrivals and must be carried across chunks.
    ts = [1000, 1001, 1002] + [0] * 8 + [1003, 1004]
    amount = [1.0] * len(ts)
    for bounds in ([0, 3, 13], [0, 5, 9, 13], [0, 1, 2, 3, 4, 11, 12, 13]):
        assert _chunked(ts, amount, 300, 4, 2.0, bounds) == _sequential(ts, amount, 300, 4, 2.0)


def _plain_rows(df):
    cols = ["seq", "account_id", "amount", "country", "latitude", "longitude", "timestamp_ms"]
    return [r.asDict() for r in df.select(*cols).collect()]


def test_skew_aware_arrival_split_keeps_every_row(spark):
    txns = prepare_table(read_table(spark, data_dir("sf0.01"), "card_txns"))
    plain = skew_aware_arrival_features(txns, hot_rows=None).select(
        "seq", "txn_count_lifetime", "velocity", "micro_count", "prev_timestamp_ms", "prev_country")
    split = skew_aware_arrival_features(txns, hot_rows=200, chunk_seq=300).select(*plain.columns)
    assert sorted(split.collect()) == sorted(plain.collect())
