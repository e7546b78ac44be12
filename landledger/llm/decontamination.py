"""Removal of benchmark passages from training documents.

Benchmark texts are cut into windows of ten consecutive words; an item of fewer words is one
window.  Hashes of the distinct windows' word blocks are broadcast and the documents' blocks
are looked up there; each window around a block found is then verified word by word, so a
hash collision never counts.  Document texts are never shuffled: only verified hits leave a
task.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
A null or empty text has no words, so it has no windows and is never contaminated; a benchmark
row without an identifier still marks words but is not listed.  Repeated document rows each
get their own, equal result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.columns import attach, covered, sha256_of_list, text_key
from landledger.session import staged
from landledger.sources.tables import table_path

WINDOW = 10
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Broadcast the benchmark's windows up to this many (about 200 bytes each); beyond it Spark
#: shuffles the blocks and windows compared instead.
MAX_BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), NOT_IN_WORDS), lambda w: w != "")


def folded(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def anchor_size(length: int) -> int:
    """The longest block such that every run of ``length`` words holds an aligned one whole."""
    return (length + 1) // 2


def _anchor(words: Column) -> Column:
    """A hash that ignores the case of all letters; it only narrows the search."""
    return F.xxhash64(F.lower(F.array_join(words, " ")))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows: ``length``, ``window`` (its words) and the ``items`` that hold it."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    sized = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    starts = F.sequence(F.lit(0), F.size("words") - F.col("length"))
    return (
        sized.select("item", "words", "length", F.explode(starts).alias("start"))
        .select("item", "length", folded(F.slice("words", F.col("start") + 1, F.col("length"))).alias("window"))
        .groupBy("length", "window")
        .agg(F.collect_set("item").alias("items"))
    )


def _find(texts: DataFrame, known: DataFrame, length: int, small: bool, doc: str) -> DataFrame:
    """Occurrences in ``texts`` of the known windows of one length.

    A text is cut into aligned blocks of :func:`anchor_size` words and only those are looked
    up, among the blocks at every place of the windows: an occurrence holds at least one of
    them whole.  Around each block found, every window is compared word by word.
    """
    size = anchor_size(length)
    held = F.broadcast if small else (lambda df: df)
    windows = known.where(F.col("length") == length).select("window", "items")
    inside = F.transform(
        F.sequence(F.lit(0), F.lit(length - size)), lambda i: _anchor(F.slice(F.split("window", " "), i + 1, size))
    )
    anchors = windows.select(F.explode(inside).alias("anchor")).distinct()
    blocks = F.when(
        F.size("words") >= length,
        F.transform(
            F.sequence(F.lit(0), F.floor(F.size("words") / size).cast("int") - 1),
            lambda b: _anchor(F.slice("words", b * size + 1, size)),
        ),
    )
    found = (
        texts.withColumn("blocks", blocks)
        # The outer form keeps Spark from computing the blocks a second time to test for empty arrays.
        .select(doc, "text_key", "words", F.posexplode_outer("blocks").alias("block", "anchor"))
        .join(held(anchors), "anchor", "left_semi")
    )
    first = F.greatest(F.col("block") * size - (length - size), F.lit(0))
    last = F.least(F.col("block") * size, F.size("words") - length)
    around = F.transform(
        F.sequence(first, last), lambda i: F.struct(i.alias("start"), folded(F.slice("words", i + 1, length)).alias("window"))
    )
    return (
        found.select(doc, "text_key", F.inline(around))
        .join(held(windows), "window")
        .select(
            doc,
            "text_key",
            F.struct(F.col("start").cast("long").alias("start"), (F.col("start") + length).cast("long").alias("end")).alias("span"),
            "items",
        )
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Per document text that holds a benchmark window: ``n_hit`` words hit and the ``items`` found.

    Keyed by ``doc`` and ``text_key``.
    """
    known = staged(benchmark_windows(benchmark, item), "decontamination")
    sizes = {r["length"]: r["n"] for r in known.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    texts = docs.select(doc, text_key(F.col(text)).alias("text_key"), words_of(F.col(text)).alias("words"))
    hits = None
    for length in sorted(sizes) or [WINDOW]:
        found = _find(texts, known, length, sizes.get(length, 0) <= MAX_BROADCAST_WINDOWS, doc)
        hits = found if hits is None else hits.unionByName(found)
    return hits.groupBy(doc, "text_key").agg(
        covered(F.collect_set("span")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; other columns as they were."""
    found = find_passages(docs, benchmark, doc, text).select(doc, "text_key", F.lit(True).alias("hit"))
    keyed = docs.select(doc, text_key(F.col(text)).alias("text_key"), F.struct("*").alias("row"))
    return attach(keyed, found, doc, "text_key").where(F.col("hit").isNull()).select("row.*")


def benchmark_overlap_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    found = find_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    counted = docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    return attach(counted, found, "doc_id", "text_key").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        sha256_of_list(items).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
