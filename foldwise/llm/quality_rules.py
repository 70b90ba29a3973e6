"""Quality rules whose limits adapt to each language and source.

A document is measured by ratios (symbols, capitals, repeated words and lines)
and by the mean length of its words. Quantile sketches of each measure, merged
per language and source, give the usual range; a document far outside it is
rejected. The fewer documents a group has, the more the sketches of its whole
language, its whole source and the corpus count. A few fixed rules reject documents that are too short or mostly
repetition. Texts are measured by SQL functions in one pass; only the measures
are aggregated and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import WORD, stored

#: Each adaptive measure with the least spread that its limit allows for.
MEASURES = {"symbol_ratio": 0.01, "capital_ratio": 0.03, "repeat_ratio": 0.1, "dup_line_ratio": 0.1, "word_length": 1.0}
LEAST_WORDS, MOST_REPEATED = 50, 50


def _next(items: str, by: int = 1) -> Column:
    """The array ``items`` moved up by ``by`` places."""
    return F.slice(items, F.lit(1 + by), F.greatest(F.size(items) - by, F.lit(0)))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the counts that quality rules are based on to each row of ``docs``; a null text has no words.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those that equal an earlier one), ``n_repeat_words`` (words in windows of three that
    occur at least twice in the text) and ``n_capitals``. Windows are compared by
    a 64-bit hash, so a false match within one text is out of reach.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    step = docs.withColumns({"_words": F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)), "_lines": lines})
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.length(text) - F.length(F.regexp_replace(text, f"({WORD})", ""))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.slice(F.arrays_zip("_words", _next("_words").alias("b"), _next("_words", 2).alias("c")),
                            F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))})
    # equal windows stand together after sorting; their places then give the words that they cover
    step = step.withColumn("_windows", F.sort_array(F.transform("_windows", lambda w, i: F.struct(
        F.xxhash64(w).alias("hash"), i.alias("at")))))
    pairs = F.zip_with("_windows", _next("_windows"), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    step = step.withColumn("_places", F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))
    step = step.withColumn("_places", F.sort_array(F.array_distinct("_places")))
    covered = F.zip_with("_places", _next("_places"), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    step = step.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0), lambda total, n: total + n).cast("long"))
    return step.drop("_words", "_lines", "_windows", "_places")


def quality_verdicts(docs: DataFrame, least_group: int = 200, spreads: float = 4.0, with_row: bool = False) -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for each row of ``docs`` (with ``lang`` and ``source``).

    The limit of a measure is its upper quartile plus ``spreads`` times the
    distance between the quartiles, within the row's language and source. A group of
    fewer than ``least_group`` rows moves towards it in proportion to its rows,
    from the higher limit of its language and its source, which start from that of
    all rows in the same way. Whatever these say, the limit leaves room for what
    several rows of the group have in common.
    Null languages and sources form groups of their own. Repeated rows stay.
    ``with_row`` adds ``row``, a struct of all columns of ``docs``.
    """
    row = [F.struct(*docs.columns).alias("row")] if with_row else []
    measured = measure_texts(docs.select("doc_id", "lang", "source", "text", *row)).drop("text")
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = stored(measured.withColumns({
        "symbol_ratio": F.col("n_symbols") / chars, "capital_ratio": F.col("n_capitals") / chars,
        "repeat_ratio": F.col("n_repeat_words") / words, "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_length": F.col("word_chars") / words,
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
    }), "quality-measures")

    groups = stored(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in MEASURES)), "quality-groups")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)]
    share = F.least(F.lit(1.0), F.col("n") / least_group)

    def quantile(sketch: str, q: float) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit(q))

    def limit(sketch: str, least: float) -> Column:
        low, high = quantile(sketch, 0.25), quantile(sketch, 0.75)
        return high + spreads * F.greatest(high - low, F.lit(least))

    def common(sketch: str, least: float) -> Column:
        """What rows of a group share: the upper quartile, nearer to the median in small groups; none for a single row."""
        low, middle, high = (quantile(sketch, q) for q in (0.25, 0.5, 0.75))
        return F.when(F.col("n") > 1, middle + (1 - 2 / F.col("n")) * (high - middle) + spreads * F.greatest(middle - low, F.lit(least)))

    overall = groups.agg(*merged).select(
        *(F.when(F.col("n") > 0, limit(name, least)).alias(name) for name, least in MEASURES.items())).first()

    def wider(by: str) -> DataFrame:
        """Limits of each whole language or source."""
        return groups.groupBy(by).agg(*merged).select(F.col(by).alias(f"_{by}"), *(
            (share * limit(name, least) + (1 - share) * F.lit(overall[name])).alias(f"{by}_{name}") for name, least in MEASURES.items()))

    limits = groups
    for by in ("lang", "source"):
        limits = limits.join(wider(by), F.col(by).eqNullSafe(F.col(f"_{by}"))).drop(f"_{by}")
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(
        F.greatest(share * limit(name, least) + (1 - share) * F.greatest(f"lang_{name}", f"source_{name}"),
                   common(name, least)).alias(f"most_{name}") for name, least in MEASURES.items()))
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    usual = F.lit(True)
    for name in MEASURES:
        usual &= F.col(name) <= F.col(f"most_{name}")
    return judged.withColumn("kept", ~F.col("base_failed") & usual).drop("_lang", "_source")
