"""The per-account recent-transaction buffer used in arrival order.

Live scoring keeps, per account, a buffer of ``(timestamp_ms, amount)`` for
recent transactions. For each arriving row at event time ``t`` it first drops
entries older than ``t - window_ms`` (dropped entries never come back, even if
a later row is older), counts what is left (``velocity``) and the micro
payments among them (``micro_count``), then appends the row and keeps only the
newest ``cap`` entries.

Because pruning is permanent and interacts with the cap, this is a true fold
over arrival order. ``ArrivalBuffer`` is that fold for one account; the batch
scorer drives it from an Arrow-batched ``mapInArrow`` over sorted partitions,
and the streaming scorer keeps it in per-account state.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ArrivalBuffer:
    """Fold state of one account for one (window, cap, micro amount) setting."""

    __slots__ = ("window_ms", "cap", "micro", "ts", "amount", "n_micro", "min_ts")

    def __init__(self, window_ms: int, cap: int, micro: float,
                 ts: Iterable[int] = (), amount: Iterable[float] = ()):
        self.window_ms = int(window_ms)
        self.cap = int(cap)
        self.micro = float(micro)
        self.ts = list(ts)
        self.amount = list(amount)
        self.n_micro = sum(1 for a in self.amount if a < self.micro)
        self.min_ts = min(self.ts) if self.ts else None

    def step(self, t: int, amount: float) -> tuple[int, int]:
        """Score one arriving row: return (velocity, micro_count), then add it."""
        cutoff = t - self.window_ms
        if self.min_ts is not None and self.min_ts < cutoff:
            keep = [i for i, x in enumerate(self.ts) if x >= cutoff]
            self.ts = [self.ts[i] for i in keep]
            self.amount = [self.amount[i] for i in keep]
            self.n_micro = sum(1 for a in self.amount if a < self.micro)
            self.min_ts = min(self.ts) if self.ts else None
        velocity = len(self.ts)
        micro = self.n_micro
        self.ts.append(t)
        self.amount.append(amount)
        if amount < self.micro:
            self.n_micro += 1
        if self.min_ts is None or t < self.min_ts:
            self.min_ts = t
        if len(self.ts) > self.cap:
            drop = len(self.ts) - self.cap
            dropped_amounts = self.amount[:drop]
            dropped_ts = self.ts[:drop]
            del self.ts[:drop]
            del self.amount[:drop]
            self.n_micro -= sum(1 for a in dropped_amounts if a < self.micro)
            if self.min_ts in dropped_ts:
                self.min_ts = min(self.ts) if self.ts else None
        return velocity, micro

    def clear(self) -> None:
        self.ts = []
        self.amount = []
        self.n_micro = 0
        self.min_ts = None

    def __len__(self) -> int:
        return len(self.ts)


def fold_column_names(index: int) -> tuple[str, str, str]:
    """Output column names for the index-th buffer setting of a fold."""
    if index == 0:
        return "velocity", "micro_count", "buffer_size"
    return f"velocity_{index}", f"micro_count_{index}", f"buffer_size_{index}"


def make_partition_fold(settings: list[tuple[int, int, float]]):
    """A ``mapInArrow`` function that folds each account's rows in order.

    Rows must arrive sorted by account and arrival order within a partition,
    with every row of an account in the same partition. Only ``account_id``,
    ``timestamp_ms`` and ``amount`` are read; all input columns pass through
    as Arrow data and three int columns per setting are appended. Memory is
    bounded by one batch plus one account's buffers.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        buffers = [ArrivalBuffer(*s) for s in settings]
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            acc = batch.column(batch.schema.get_field_index("account_id"))
            ts = batch.column(batch.schema.get_field_index("timestamp_ms")).to_numpy(zero_copy_only=False).tolist()
            amt = batch.column(batch.schema.get_field_index("amount")).to_numpy(zero_copy_only=False).tolist()
            starts = np.zeros(n, dtype=bool)
            if n > 1:
                starts[1:] = pc.fill_null(pc.not_equal(acc.slice(1), acc.slice(0, n - 1)), True).to_numpy(
                    zero_copy_only=False
                )
            first = acc[0].as_py()
            starts[0] = first != current
            current = acc[n - 1].as_py()
            starts_list = starts.tolist()
            outputs = [(np.empty(n, np.int32), np.empty(n, np.int32), np.empty(n, np.int32)) for _ in settings]
            for i in range(n):
                if starts_list[i]:
                    for b in buffers:
                        b.clear()
                t = ts[i]
                a = amt[i]
                for b, (vel, mic, size) in zip(buffers, outputs):
                    v, m = b.step(t, a)
                    vel[i] = v
                    mic[i] = m
                    size[i] = len(b.ts)
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            for k, (vel, mic, size) in enumerate(outputs):
                arrays += [pa.array(vel), pa.array(mic), pa.array(size)]
                names += list(fold_column_names(k))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return fold
