"""Which fields and JSON types a topic's values carry, to notice changes by producers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import PARSED_ORDER
from ..session import run_dir
from ..sources.records import only_object


def _json_type(kind: Column, text: Column) -> Column:
    """Name of a field's type from its variant type and its text."""
    whole = ~text.rlike("[.eE]")
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
            .when(whole, "integer").otherwise("number"))


def with_layout(records: DataFrame) -> DataFrame:
    """Add ``layout``: the top-level fields of the JSON object in ``value`` with their JSON types, as they come.

    Rows with other values are left out.
    """
    # The same object read twice: as variants, which know strings from numbers, and as exact text, which
    # knows 1.0 from 1. One-row generators keep the parses from being repeated for every use of their fields.
    parsed = records.select("*", F.explode(only_object(F.col("value"), "map<string,variant>")).alias("_kinds")).where("_kinds is not null")
    parsed = parsed.select("*", F.explode(only_object(F.col("value"), "map<string,string>")).alias("_texts"))
    found = F.zip_with(F.map_entries("_kinds"), F.map_values("_texts"), lambda k, t: F.struct(
        k["key"].alias("field"), F.coalesce(F.schema_of_variant(k["value"]), F.lit("VOID")).alias("kind"), t.alias("text")))
    fields = F.transform(found, lambda f: F.struct(f["field"].alias("field"), _json_type(f["kind"], f["text"]).alias("json_type")))
    return parsed.select(*records.columns, F.explode(F.array(fields)).alias("layout"))


def field_types(layout: Column) -> Column:
    """The fields of a layout as an array of ``field`` and ``json_type``.

    A repeated name counts once, with its last value. Known fields that are absent come as ``missing``.
    """
    names = F.transform(layout, lambda f: f["field"])
    last = F.filter(layout, lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["field"]))
    missing = F.transform(F.array_except(F.array(*map(F.lit, PARSED_ORDER)), names),
                          lambda n: F.struct(n.alias("field"), F.lit("missing").alias("json_type")))
    return F.concat(last, missing)


def topic_schema_report(raw: DataFrame) -> DataFrame:
    """One row per field name and JSON type found in the values that are JSON objects.

    ``known`` tells the fields of the transaction schema from others, ``records`` counts the records and
    ``first_seen`` is the earliest. Copies of a record count once. Few different layouts
    occur, so records are counted by a hash of theirs, and no JSON text is moved. Layouts are written
    to the session's shared folder, where they take little room, so that values are parsed once.
    """
    path = run_dir(raw.sparkSession, "layouts")
    found = with_layout(raw.select("partition", "offset", "timestamp", "value")).drop("value").withColumn("id", F.xxhash64("layout"))
    found.write.parquet(path)
    found = raw.sparkSession.read.schema(found.schema).parquet(path)
    layouts = found.select("id", "layout").distinct()
    records = found.select("partition", "offset", "timestamp", "id").distinct().groupBy("id").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"))
    return (records.join(layouts, "id").select(F.explode(field_types(F.col("layout"))).alias("t"), "records", "first_seen")
            .groupBy("t.field", "t.json_type").agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"))
            .select("field", "json_type", F.col("field").isin(*PARSED_ORDER).alias("known"), "records", "first_seen"))
