"""Find and mask e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with their checks (number ranges, digit counts, the Luhn sum)
give spans that always count. Wider patterns then propose more, which may overlap:
misspelt addresses, numbers with a wrong check digit or odd grouping. Gradient
boosted trees score those by format and context, and each kind's threshold
accepts what looks like the strict finds of that kind.

The trees learn from a bounded sample of documents, in which every kind found
anywhere takes part, with the strict finds as positive examples. The thresholds come
from the strict finds of the whole table. The features leave out what the strict checks test. The fitted
trees become one SQL expression, so whole texts are searched, scored and
masked in one pass of built-in functions, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 4_000
RECALL = 0.98

# Possessive quantifiers and anchors at the start of a run keep long texts linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "address": r"(?:\G|(?<![^\x20\x09-\x0D@]))[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]++",
    "joined": r"[0-9](?:[.-]?+[0-9])++",
    "spaced": r"\+?[0-9](?:[\x20().-]{0,2}+[0-9])++",
}
_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_LUHN = (f"aggregate(transform(split(reverse({_DIGITS}), ''), (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(d > '4', 9, 0))), 0, "
         "(s, d) -> s + d) % 10 = 0")
CHECKS = {
    "email": "true",
    "ip": r"forall(split(m.value, r'\.'), p -> length(ltrim('0', p)) < 3 or (length(ltrim('0', p)) = 3 and ltrim('0', p) <= '255'))",
    "card": f"case when length({_DIGITS}) between 16 and 19 then {_LUHN} else false end",
    "phone": f"length({_DIGITS}) between 8 and 15",
}
# What the trees see of a candidate ``m`` in ``_text``.
FEATURES = {
    "digits": f"length({_DIGITS})",
    "letters": "length(regexp_replace(m.value, '[^A-Za-z]', ''))",
    "dots": r"size(split(m.value, r'\.')) - 1",
    "gaps": r"length(regexp_replace(m.value, r'[^\x20().-]', ''))",
    "plus": "int(startswith(m.value, '+'))",
    "length": "m.end - m.start",
    "joined_before": r"int(substring(_text, m.start, int(m.start > 0)) rlike r'[^\x20\x09-\x0D]')",
    "joined_after": r"int(substring(_text, m.end + 1, 1) rlike r'[^\x20\x09-\x0D]')",
    "named_before": "int(lower(substring(_text, greatest(1, m.start - 15), least(16, m.start))) rlike '(mail|phone|tel|card|call|addr|ip|fax)')",
}


@dataclass(frozen=True)
class SpanModel:
    """SQL expressions over a candidate ``m``: its score, and the score it needs."""

    score: str
    least: dict[str, float]


def _matches(docs: DataFrame, name: str, pattern: str, hint: str, check: str) -> DataFrame:
    """Add the matches ``m`` of ``pattern`` in ``_text`` that pass ``check``: value, start, end.

    Starts follow from the lengths of all matches and of the texts between them,
    counted in characters from 0. Only passing matches are gathered, so a long text
    full of plain numbers costs time in proportion to its length.
    """
    docs = docs.withColumn("_found", F.expr(f"if(contains(_text, '{hint}') or '{hint}' = '0', regexp_extract_all(_text, r'{pattern}', 0), array())"))
    empty = "cast(array() as array<struct<value:string,start:int,end:int>>)"
    return docs.withColumn(name, F.expr(
        f"if(size(_found) = 0, {empty}, aggregate(filter(zip_with(_found, split(_text, r'{pattern}', -1), "
        "(m, g) -> named_struct('value', m, 'gap', length(g))), m -> m.value is not null), "
        f"named_struct('at', 0, 'spans', {empty}), (s, m) -> named_struct('at', s.at + m.gap + length(m.value), 'spans', if({check}, concat(s.spans, "
        "array(named_struct('value', m.value, 'start', s.at + m.gap, 'end', s.at + m.gap + length(m.value)))), s.spans)), s -> s.spans))")).drop("_found")


def _strict_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_text`` and ``base_spans``: kind, start and end of the strict finds."""
    docs = docs.withColumn("_text", F.coalesce(F.col(text).cast("string"), F.lit("")))
    hints = {"email": "@", "ip": ".", "card": "0", "phone": "+"}
    for kind, pattern in STRICT.items():
        docs = _matches(docs, f"_{kind}", pattern, hints[kind], CHECKS[kind])
    spans = [f"transform(_{k}, m -> named_struct('kind', '{k}', 'start', m.start, 'end', m.end))" for k in KINDS]
    return docs.withColumn("base_spans", F.expr(f"concat({', '.join(spans)})")).drop(*[f"_{k}" for k in KINDS])


def _candidates(docs: DataFrame) -> DataFrame:
    """Add ``_wide``: candidates of the wide patterns with their features."""
    for name, pattern in WIDE.items():
        docs = _matches(docs, f"_{name}", pattern, *(("@", "true") if name == "address" else ("0", f"length({_DIGITS}) > 6")))
    kind = ("case when contains(m.value, '@') then 'email' when startswith(m.value, '+') then 'phone' "
            f"when size(split(m.value, r'\\.')) = 4 then 'ip' when length({_DIGITS}) > 12 then 'card' else 'phone' end")
    fields = ", ".join(f"'{k}', cast({v} as double)" for k, v in FEATURES.items())
    docs = docs.withColumn("_wide", F.expr(
        f"transform(concat({', '.join('_' + n for n in WIDE)}), m -> named_struct('kind', {kind}, 'start', m.start, 'end', m.end, {fields}))"))
    return docs.drop(*[f"_{n}" for n in WIDE])


def _tree_sql(node) -> str:
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction())) + "D"
    name = list(FEATURES)[node.split().featureIndex()]
    return f"if(m.{name} <= {float(node.split().threshold())!r}D, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})"


def fit_spans(docs: DataFrame, text: str = "text", sample: int = SAMPLE, trees: int = 8, recall: float = RECALL) -> SpanModel | None:
    """Fit the trees on the candidates in up to ``sample`` documents, and as many with finds.

    Returns None, so that only strict finds count, when the table has no strict finds or
    the sample nothing else.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    ensure_checkpoint_dir(docs.sparkSession)
    holders = _strict_spans(docs.select("doc_id", text), text).select("doc_id", F.explode(F.expr("array_distinct(base_spans.kind)")).alias("kind")).distinct().checkpoint()
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    for kind in KINDS:
        ids = ids.unionByName(holders.where(F.col("kind") == kind).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // len(KINDS)))
    ids = ids.distinct()
    some = _candidates(_strict_spans(docs.select("doc_id", text).join(F.broadcast(ids), "doc_id"), text))
    strict = "exists(base_spans, b -> b.kind = m.kind and b.start = m.start and b.end = m.end)"
    rows = some.select("base_spans", F.explode("_wide").alias("m")).select("m", F.expr(f"double({strict})").alias("label")).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.select("label", "m.*"))
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=5).fit(table.select("label", "features"))
    score = " + ".join(f"{w!r}D * {_tree_sql(t._call_java('rootNode'))}" for w, t in zip(model.treeWeights, model.trees, strict=True))
    every = _candidates(_strict_spans(docs.select(text), text).where("size(base_spans) > 0"))
    found = every.select(F.explode(F.expr(f"filter(_wide, m -> {strict})")).alias("m")).select("m.kind", F.expr(score).alias("score")).groupBy("kind").agg(
        F.percentile_approx("score", 1 - recall, 10_000).alias("least"))
    return SpanModel(score, {r.kind: r.least for r in found.collect()})


def find_spans(docs: DataFrame, model: SpanModel | None, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` (``kind``, ``start``, ``end``) to ``docs``.

    ``spans`` has the strict finds and the accepted candidates that overlap none of
    them or each other, by kind and start. Null texts have no spans.
    """
    docs = _strict_spans(docs, text)
    if model is None or not model.least:
        return docs.withColumn("spans", F.col("base_spans")).drop("_text")
    needed = "case m.kind " + " ".join(f"when '{k}' then {v!r}D" for k, v in model.least.items()) + " end"
    docs = _candidates(docs).withColumn("_more", F.expr(
        "array_sort(transform(filter(_wide, m -> not exists(base_spans, b -> b.start < m.end and m.start < b.end) and "
        f"coalesce({model.score} >= {needed}, false)), m -> named_struct('start', m.start, 'end', m.end, 'kind', m.kind)))"))
    # Of overlapping candidates the first and, from one start, the shortest stays.
    empty = "cast(array() as array<struct<kind:string,start:int,end:int>>)"
    docs = docs.withColumn("_more", F.expr(
        f"aggregate(_more, named_struct('last', 0, 'spans', {empty}), (s, m) -> if(m.start < s.last, s, named_struct('last', m.end, 'spans', "
        "concat(s.spans, array(named_struct('kind', m.kind, 'start', m.start, 'end', m.end))))), s -> s.spans)"))
    by_kind = [f"array_sort(filter(concat(base_spans, _more), m -> m.kind = '{k}'))" for k in KINDS]
    return docs.withColumn("spans", F.expr(f"concat({', '.join(by_kind)})")).drop("_text", "_wide", "_more")


def mask_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """The same rows and columns with every span of ``text`` replaced by its kind.

    ``n_chars`` follows the new text if the table has it. Null texts stay null.
    """
    found = find_spans(docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text")), model)
    order = "array_sort(transform(spans, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind)))"
    # Strict finds of different kinds can overlap; the text between spans is never repeated.
    masked = F.expr(
        f"aggregate({order}, named_struct('at', 0, 'parts', cast(array() as array<string>)), (s, m) -> named_struct("
        "'at', greatest(s.at, m.end), 'parts', if(m.start < s.at, s.parts, concat(s.parts, array("
        "substring(text, s.at + 1, m.start - s.at), concat('[', upper(m.kind), ']'))))), "
        "s -> concat(array_join(s.parts, ''), substring(text, s.at + 1)))")
    found = found.select("row", F.when(F.size("spans") > 0, masked).otherwise(F.col("text")).alias("masked"))
    new: dict[str, Column] = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return found.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_spans(docs, fit_spans(docs))
    listed = (lambda c: F.expr(f"array_join(transform({c}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"))
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
