"""Running numpy code over the text column of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import blocks


def with_text(docs: DataFrame, text: str, *columns: str) -> DataFrame:
    """``columns`` and the text column as a string named ``text``."""
    return docs.select(*columns, F.col(text).cast("string").alias("text"))


def stored(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write rows and read them back: lineage ends, and later steps read only the columns they use."""
    rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def map_texts(docs: DataFrame, columns: list[str], fields: str | T.StructType,
              compute: Callable[[pa.RecordBatch], Iterable]) -> DataFrame:
    """Add columns computed from texts to ``columns``; the text itself is dropped.

    ``compute`` gets a batch of rows with the column ``text`` and returns one
    array per field, each with a value for every row.
    """
    fields = T._parse_datatype_string(fields) if isinstance(fields, str) else fields
    schema = T.StructType([docs.schema[c] for c in columns] + list(fields))

    def run(batches):
        for batch in batches:
            for piece in blocks(batch):
                added = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(piece)]
                yield pa.RecordBatch.from_arrays([piece.column(c) for c in columns] + added, schema.names)

    return docs.select(*columns, "text").mapInArrow(run, schema)


def filter_texts(docs: DataFrame, text: str, keep: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Keep the rows for which ``keep`` is true, with all columns and no shuffle.

    ``keep`` gets batches with the single column ``text``.
    """
    at = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(at)], ["text"])
            masks = [np.asarray(keep(piece), bool) for piece in blocks(texts)]
            if masks:
                yield batch.filter(pa.array(np.concatenate(masks)))

    return docs.mapInArrow(run, docs.schema)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each document's entries of ``values``; 0 for an empty document."""
    total = np.concatenate([np.zeros((1,) + values.shape[1:]), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
