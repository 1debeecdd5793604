"""Topic record values in the producer's exact JSON layout.

Published values are JSON objects laid out as Python's ``json.dumps`` writes
them: ``", "`` and ``": "`` separators, non-ASCII escaped as ``\\uXXXX``
(surrogate pairs above U+FFFF) and doubles in their shortest round-trip
form. Consumers hash and size these bytes, so the layout must be exact.

Spark's ``to_json`` differs on all three points, so the text is produced by
an Arrow-batched Python UDF around ``json.dumps``; it is a per-row formatting
helper only, and Spark partitions the work.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _dumps_row(names: tuple[str, ...]):
    def dumps(*values):
        return json.dumps(dict(zip(names, values)))

    return dumps


def json_object(columns: list[str]) -> Column:
    """One JSON object per row from ``columns``, keys in the given order."""
    names = tuple(columns)
    fn = F.udf(_dumps_row(names), T.StringType(), useArrow=True)
    return fn(*[F.col(c) for c in columns])
