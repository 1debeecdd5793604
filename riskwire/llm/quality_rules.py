"""Quality rules whose cutoffs follow each language and source.

Texts are measured with SQL functions alone. Each measure gets a KLL quantile
sketch per language and source; sketches merge into those of the language and of
the whole table, which stand in where a group is small. A document fails when a measure lies
beyond its group's outer fence, the quartile plus three times the spread between
quartiles, so a group's own habits set its cutoffs and an ordinary group loses
nothing.

Fixed base rules come first: texts that are very short or mostly repeat
themselves fail whatever their group looks like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Groups with fewer documents use their language's cutoffs, or the table's.
LEAST_GROUP = 200
FENCE = 3.0

# Measures with cutoffs, the least spread that a fence assumes, and whether low values fail too.
MEASURES = {"symbols_per_word": (0.05, False), "chars_per_word": (0.5, True), "duplicate_lines": (0.05, False), "repeated_words": (0.04, False)}


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Count words, symbols, duplicate lines and repeated words of whole texts.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    to ``docs``. Null counts as an empty text.
    """
    spaces = "concat(' ', char(9), char(10), char(11), char(12), char(13))"
    docs = docs.withColumn("_text", F.coalesce(F.col(text).cast("string"), F.lit("")))
    docs = docs.withColumn("_words", F.expr("filter(split(_text, '[\\\\x20\\\\x09-\\\\x0D]+'), w -> w <> '')"))
    # A window's hash and its place share one long, so equal windows sort side by side.
    docs = docs.withColumn("n_words", F.size("_words").cast("long")).withColumn("_bits", F.expr("length(bin(n_words))"))
    docs = docs.withColumn("_windows", F.expr(
        f"if(n_words < {REPEAT_WORDS}, array(), sort_array(transform(sequence(1, cast(n_words as int) - {REPEAT_WORDS - 1}), "
        f"i -> shiftleft(xxhash64(slice(_words, i, {REPEAT_WORDS})), _bits) | cast(i as bigint))))"))
    docs = docs.withColumn("_repeated", F.expr(
        "sort_array(transform(filter(transform(_windows, (w, k) -> if("
        "(k > 0 and shiftright(_windows[k - 1], _bits) = shiftright(w, _bits)) or "
        "(k + 1 < size(_windows) and shiftright(get(_windows, k + 1), _bits) = shiftright(w, _bits)), "
        "w & (shiftleft(1L, _bits) - 1), 0L)), w -> w > 0), w -> w))"))
    docs = docs.withColumn("_lines", F.expr("filter(split(_text, '\\n', -1), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"))
    return docs.select(
        *[c for c in docs.columns if not c.startswith("_")],
        F.expr(f"cast(length(translate(_text, {spaces}, '')) as long)").alias("word_chars"),
        F.expr(f"cast(length(_text) - length(translate(_text, '{SYMBOLS}', '')) as long)").alias("n_symbols"),
        F.expr("cast(size(_lines) - size(array_distinct(_lines)) as long)").alias("n_dup_lines"),
        # Each repeated window adds the words up to the next one, at most its own.
        F.expr("aggregate(_repeated, struct(0L as last, 0L as words), (s, w) -> struct(w as last, "
               f"s.words + if(s.last = 0, {REPEAT_WORDS}L, least({REPEAT_WORDS}L, w - s.last)) as words), s -> s.words)").alias("n_repeat_words"),
    )


def _quantiles(sketch: str) -> str:
    return f"array({', '.join(f'kll_sketch_get_quantile_double({sketch}, {q}D)' for q in (0.25, 0.75))})"


def adaptive_cutoffs(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure, by ``lang`` and ``source``."""
    group = measured.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES])
    language = group.groupBy(F.col("lang").alias("of_lang")).agg(F.sum("docs").alias("lang_docs"), *[
        F.expr(f"kll_merge_agg_double({m})").alias(f"lang_{m}") for m in MEASURES])
    table = group.agg(*[F.expr(f"kll_merge_agg_double({m})").alias(f"all_{m}") for m in MEASURES])
    rows = group.join(language, F.col("lang").eqNullSafe(F.col("of_lang"))).join(F.broadcast(table))
    out = [F.col("lang").alias("cut_lang"), F.col("source").alias("cut_source")]
    for m, (least, both) in MEASURES.items():
        q = (f"case when docs >= {LEAST_GROUP} then {_quantiles(m)} when lang_docs >= {LEAST_GROUP} then {_quantiles('lang_' + m)} "
             f"else {_quantiles('all_' + m)} end")
        rows = rows.withColumn(f"q_{m}", F.expr(q))
        spread = f"{FENCE} * greatest({least}, q_{m}[1] - q_{m}[0])"
        out += [F.expr(f"q_{m}[1] + {spread}").alias(f"high_{m}"), F.expr(f"q_{m}[0] - {spread}" if both else "-1D").alias(f"low_{m}")]
    return rows.select(*out)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; a null language or source is
    a group like any other. Repeated rows are judged alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = text_measures(docs.select("doc_id", "lang", "source", "text")).drop("text")
    words = F.greatest("n_words", F.lit(1))
    measured = counts.select(
        "*", F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words").alias("base_failed"),
        (F.col("n_symbols") / words).alias("symbols_per_word"), (F.col("word_chars") / words).alias("chars_per_word"),
        (F.col("n_dup_lines") / words).alias("duplicate_lines"), (F.col("n_repeat_words") / words).alias("repeated_words"))
    # The counts are small next to the texts; keeping them saves measuring twice.
    measured = measured.checkpoint()
    cutoffs = adaptive_cutoffs(measured.where("not base_failed"))
    inside = " and ".join(f"{m} between coalesce(low_{m}, {m}) and coalesce(high_{m}, {m})" for m in MEASURES)
    joined = measured.join(cutoffs, F.col("lang").eqNullSafe(F.col("cut_lang")) & F.col("source").eqNullSafe(F.col("cut_source")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         F.expr(f"not base_failed and {inside}").alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the base rules and its group's cutoffs."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
