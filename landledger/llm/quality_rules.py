"""Quality rules with thresholds taken from the corpus itself, per language and source.

Each document gets a few surface measures.  A mergeable KLL quantile sketch of every
measure is built per language and source in one aggregate; merging those sketches gives the
language's, which serves sources with few documents.  A document is judged against a fence above the upper
quartile of its own group, so a source of tables or of code is held to what is usual there
instead of to one fixed cutoff.  Only two limits stay fixed: documents of fewer than
``MIN_WORDS`` words, and those of which more than half is repeated three-word windows.

A word is a run of characters other than blanks, tabs and line ends.  A null text has no
words and fails; a null language or source is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.columns import attach, bound
from landledger.session import staged
from landledger.sources.tables import table_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BLANKS = r"[\x20\x09-\x0D]+"
IN_WORDS = r"[^\x20\x09-\x0D]"

#: Measure -> the least spread its fence allows for, so that a group whose documents are
#: nearly all alike does not reject the first one that differs a little.
MEASURES = {"symbols_per_word": 0.05, "duplicate_line_share": 0.10, "word_length": 2.0, "capital_share": 0.10}
#: A fence lies this many spreads (upper quartile minus median) above the upper quartile.
FENCE = 4.0
#: A group's own fence weighs as much as its language's when it has this many documents.
EVEN_GROUP = 200


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in ``words``.

    Windows are told apart by a 64-bit hash.  Sorting them with their places puts equal ones
    side by side, so the work stays n log n for any length of text.
    """

    def places(windows: Column) -> Column:
        def repeats(w: Column, i: Column) -> Column:
            same_before = F.coalesce(F.get(windows, i - 1)["h"] == w["h"], F.lit(False))
            return same_before | F.coalesce(F.get(windows, i + 1)["h"] == w["h"], F.lit(False))

        return F.array_sort(F.transform(F.filter(windows, repeats), lambda w: w["i"]))

    def union_length(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda n, gap: n + gap)

    def count(w: Column) -> Column:
        hashes = F.slice(
            F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.size(w) - 2
        )
        return bound(
            hashes,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
                bound(
                    bound(
                        F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), places
                    ),
                    union_length,
                )
            ),
        )

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(bound(words, count))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measured`` of counts and the measures judged."""
    body = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(IN_WORDS))
    symbols = F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", ""))
    capitals = F.length(F.regexp_replace(body, r"[^A-Z]+", ""))
    line_counts = bound(
        lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))
    )
    staged = docs.withColumn("_words", bound(words_of(body), counts)).withColumn("_lines", line_counts)
    n = F.greatest(F.col("_words.n_words"), F.lit(1))
    return staged.withColumn(
        "measured",
        F.struct(
            "_words.n_words",
            "_words.word_chars",
            symbols.cast("long").alias("n_symbols"),
            F.col("_lines.again").cast("long").alias("n_dup_lines"),
            "_words.n_repeat_words",
            (symbols / n).alias("symbols_per_word"),
            (F.col("_lines.again") / F.greatest(F.col("_lines.all"), F.lit(1))).alias("duplicate_line_share"),
            (F.col("_words.word_chars") / n).alias("word_length"),
            (capitals / F.greatest(F.col("_words.word_chars"), F.lit(1))).alias("capital_share"),
        ),
    ).drop("_words", "_lines")


def base_failed(measured: Column) -> Column:
    return (measured["n_words"] < MIN_WORDS) | (
        100 * measured["n_repeat_words"] > MAX_REPEATED_PERCENT * measured["n_words"]
    )


def _fence(sketch: Column, least_spread: float) -> Column:
    quartile = F.kll_sketch_get_quantile_double(sketch, F.lit(0.75))
    median = F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
    return quartile + FENCE * F.greatest(quartile - median, F.lit(least_spread))


def fences(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source: the upper fence of each measure.

    The less a group holds, the more its fences lean towards those of its whole language.
    Documents that already fail a fixed limit are left out, so junk does not widen the fences.
    Only sketches (a few kB each) leave a task, however many documents a group has.
    """
    usable = measured.where(~base_failed(F.col("measured")))
    groups = usable.groupBy(lang, source).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.col(f"measured.{m}")).alias(m) for m in MEASURES],
    )
    languages = groups.groupBy(lang).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(F.col(m)).alias(m) for m in MEASURES]
    )

    own_weight = F.col("n") / (F.col("n") + EVEN_GROUP)
    blended = F.struct(*[(own_weight * F.col("own")[m] + (1 - own_weight) * F.col("shared")[m]).alias(m) for m in MEASURES])
    limits = F.struct(*[_fence(F.col(m), spread).alias(m) for m, spread in MEASURES.items()])
    return attach(
        groups.select(lang, source, "n", limits.alias("own")), languages.select(lang, limits.alias("shared")), lang
    ).select(lang, source, blended.alias("fence"))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept`` (both boolean, never null)."""
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(f"measured.{m}") <= F.col(f"fence.{m}"))
    failed = base_failed(F.col("measured"))
    return (
        attach(measured, fences(measured, lang, source), lang, source)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(within, F.lit(True)))
        .drop("fence")
    )


def quality_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept.

    The measures are written once, without texts: the fences and the verdicts both read them.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    measured = staged(measure(docs).select("doc_id", "lang", "source", "measured"), "quality_rules")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(measured).select("doc_id", *[f"measured.{c}" for c in counts], "base_failed", "kept")
