"""Raw topic records: reading, parsing and dead letters.

A raw record is ``partition, offset, topic, key, value, timestamp, headers``
with a UTF-8 JSON transaction in ``value``. Parsing is strict: the six fields
the scorer needs must be present with the right JSON type, and every other
field is typed by the fixed 20-field schema (wrong JSON type gives null, never
a coerced value). Records that fail go to dead letters with key and value
intact, so every distinct record lands in exactly one of the two outputs.

Each field is parsed into Spark's VARIANT type, which keeps its JSON type;
all checks are JVM-side column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import PARSED_ORDER, RAW_FIELDS, REQUIRED_FIELDS, record_schema
from ..session import read_stream_files

RECORD_COLUMNS = ["partition", "offset", "topic", "key", "value", "timestamp", "headers"]

# Records of a topic that one micro-batch takes unless the source's options say otherwise.
# It bounds what a busy account brings into one task.
RECORDS_PER_BATCH = 2_000_000

# Field of the element that is put behind a value to see whether it was read to its end.
END_MARK = "end mark"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


@dataclass(frozen=True)
class RecordSource:
    """Where raw records come from.

    ``fmt="kafka"`` reads a topic (``options`` carry the bootstrap servers
    and ``subscribe``), starting at the earliest offset. Any file format
    (``parquet``, ``json``) reads files already in the record shape, which is
    how offline copies of the topic are replayed.
    """

    fmt: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None


def read_raw(spark: SparkSession, source: RecordSource, streaming: bool = False) -> DataFrame:
    """Read raw records as a batch or a stream, in the record shape."""
    reader = spark.readStream if streaming else spark.read
    if source.fmt == "kafka":
        limit = {"maxOffsetsPerTrigger": RECORDS_PER_BATCH} if streaming else {}
        opts = {"startingOffsets": "earliest", **limit, **source.options}
        df = reader.format("kafka").options(**opts).load()
        return df.select(
            F.col("partition").cast("int").alias("partition"),
            F.col("offset").cast("long").alias("offset"),
            "topic",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp"),
            F.col("headers").cast("array<struct<key:string,value:string>>").alias("headers")
            if "headers" in df.columns
            else F.lit(None).cast("array<struct<key:string,value:string>>").alias("headers"),
        )
    if streaming:
        opts = dict(source.options)
        if source.max_files_per_trigger:
            opts["maxFilesPerTrigger"] = source.max_files_per_trigger
        df = read_stream_files(spark, source.path, record_schema(), source.fmt, **opts)
    else:
        df = reader.format(source.fmt).options(**source.options).load(source.path)
    return df.select(*RECORD_COLUMNS)


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (partition, offset): identical copies of a record count once.

    Copies of a record are identical in every column, so a plain ``distinct``
    (a hash aggregate with map-side combine) removes them without ordering.
    """
    return raw.select(*RECORD_COLUMNS).distinct()




def only_object(value: Column, kind: str) -> Column:
    """Parse text as one JSON object of the type ``kind``, a map or a struct with the text
    field ``END_MARK``; null if the text is anything else.

    The text is parsed as the first element of an array. The parser ignores what follows
    the end of an array, and text could end the array early, so a last element that only
    this text has, its hash, must have been read too. The object comes as the one element
    of an array, ready to explode.
    """
    mark = F.xxhash64(value).cast("string")
    row = F.concat(F.lit("["), value, F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.transform(F.array(F.from_json(row, f"array<{kind}>", strict)), lambda objects: F.when(
        (F.size(objects) == 2) & (F.get(objects, F.lit(1))[END_MARK].cast("string") == mark), F.get(objects, F.lit(0))))


def parse_fields(value: Column) -> Column:
    """Parse a JSON object into a struct of its known fields as VARIANTs, so that
    each keeps its own JSON type; null if the value is anything else. The struct
    comes as the one element of an array, ready to explode.
    """
    fields = ", ".join(f"`{n}`: variant" for n, _ in RAW_FIELDS)
    return only_object(value, f"struct<{fields}, `{END_MARK}`: string>")


def with_parsed(records: DataFrame) -> DataFrame:
    """Add ``_f``, the parsed value, computed exactly once per record.

    The parse is produced by a one-row generator, so it is its own plan node:
    filters on its fields cannot be pushed beneath it (which would inline and
    repeat the parse in every branch of the checks) and the optimizer cannot
    split it into one single-field parse per field.
    """
    return records.select("*", F.explode(parse_fields(F.col("value"))).alias("_f"))


def _kind(fields: Column, name: str) -> Column:
    """JSON type of one field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>; SQL null when absent."""
    return F.schema_of_variant(fields.getField(name))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL(")


def _is_integer(kind: Column) -> Column:
    # Whole numbers written with a point, or too large for a long, are decimals.
    return kind.isin(*_INTEGER_TYPES)


def _type_ok(kind: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return kind == "STRING"
    if isinstance(dtype, T.DoubleType):
        return _is_number(kind)
    if isinstance(dtype, T.LongType):
        return _is_integer(kind)
    if isinstance(dtype, T.BooleanType):
        return kind == "BOOLEAN"
    raise TypeError(f"unsupported field type {dtype}")


def _typed(fields: Column, name: str, dtype: T.DataType) -> Column:
    value = F.try_variant_get(fields.getField(name), "$", dtype.simpleString())
    return F.when(_type_ok(_kind(fields, name), dtype), value).alias(name)


def with_validation(records: DataFrame) -> DataFrame:
    """Add ``_f`` (the value's fields as VARIANTs) and ``error_kind``/``error``.

    ``error_kind`` is null for a valid value, else the first failing check:
    ``empty``, ``malformed``, ``missing_field`` or ``bad_type``. ``error`` names
    the check and the fields involved. The value is parsed once (see
    ``parse_fields``); a value that is not a JSON object, or has text after
    its closing brace, is malformed.
    """
    return check_fields(with_parsed(records))


def check_fields(df: DataFrame) -> DataFrame:
    """The checks of ``with_validation`` on records that carry their parsed fields ``_f``."""
    value = F.col("value")
    f = F.col("_f")
    types = dict(RAW_FIELDS)
    kinds = {n: _kind(f, n) for n in REQUIRED_FIELDS}
    missing = F.array_compact(
        F.array(*[F.when(kinds[n].isNull() | (kinds[n] == "VOID"), F.lit(n)) for n in REQUIRED_FIELDS])
    )
    bad = F.array_compact(
        F.array(*[F.when(~_type_ok(kinds[n], types[n]), F.lit(n)) for n in REQUIRED_FIELDS])
    )
    trimmed = F.trim(value, F.lit(" \t\r\n"))
    well_formed = f.isNotNull() & trimmed.startswith("{") & trimmed.endswith("}")
    ts_fits = F.try_variant_get(f.getField("timestamp_ms"), "$", "bigint").isNotNull()
    kind = (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(~well_formed, F.lit("malformed"))
        .when(F.size(missing) > 0, F.lit("missing_field"))
        .when((F.size(bad) > 0) | ~ts_fits, F.lit("bad_type"))
    )
    detail = (
        F.when(kind == "missing_field", F.concat(F.lit(": "), F.array_join(missing, ",")))
        .when((kind == "bad_type") & (F.size(bad) > 0), F.concat(F.lit(": "), F.array_join(bad, ",")))
        .when(kind == "bad_type", F.lit(": timestamp_ms"))
        .otherwise(F.lit(""))
    )
    return df.withColumn("error_kind", kind).withColumn(
        "error", F.when(kind.isNotNull(), F.concat(kind, detail))
    )


# Fields that some producers send as text, and what a JSON number looks like.
NUMBERS_AS_TEXT = ("amount", "latitude", "longitude", "timestamp_ms")
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def with_repaired_numbers(checked: DataFrame) -> DataFrame:
    """Turn numbers that were sent as text into numbers in ``_f``, and check the records again.

    Only a text that is exactly a JSON number changes; all other fields stay as parsed.
    """
    f = F.col("_f")
    fields = []
    for name, _ in RAW_FIELDS:
        field = f.getField(name)
        if name in NUMBERS_AS_TEXT:
            text = F.when(_kind(f, name) == "STRING", F.try_variant_get(field, "$", "string"))
            field = F.when(text.rlike(_JSON_NUMBER), F.try_parse_json(text)).otherwise(field)
        fields.append(field.alias(name))
    repaired = F.when(f.isNotNull(), F.struct(*fields))
    # As in ``with_parsed``, a one-row generator keeps the fields from being computed for each use.
    return check_fields(checked.select(*[c for c in checked.columns if c not in ("_f", "error_kind", "error")], F.explode(F.array(repaired)).alias("_f")))


def typed_fields(fields: Column, names: Sequence[str] = PARSED_ORDER) -> list[Column]:
    """Transaction fields typed from the parsed value; all 20, in parsed order, if not named."""
    types = dict(RAW_FIELDS)
    return [_typed(fields, n, types[n]) for n in names]


def parse_transactions(raw: DataFrame, dedupe: bool = True, columns: Sequence[str] = PARSED_ORDER) -> DataFrame:
    """Typed transaction rows of the valid records, keyed by (partition, offset).

    Retried sends (same transaction at a later offset) stay separate rows. Copies of
    one record go after parsing, so only ``columns`` are shuffled, not the JSON text.
    """
    valid = with_validation(raw).where(F.col("error_kind").isNull()).select(
        "partition", "offset", *typed_fields(F.col("_f"), columns)
    )
    return valid.distinct() if dedupe else valid


def dead_letters(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records that cannot be scored, with key and value as stored and a reason."""
    records = distinct_records(raw) if dedupe else raw
    checked = with_validation(records)
    return checked.where(F.col("error_kind").isNotNull()).select(
        "partition", "offset", "key", "value", "error"
    )


def dead_letter_summary(raw: DataFrame) -> DataFrame:
    """Dead letters counted by kind of failure."""
    checked = with_validation(distinct_records(raw))
    return (
        checked.where(F.col("error_kind").isNotNull())
        .groupBy("error_kind")
        .agg(F.count(F.lit(1)).alias("records"))
    )
