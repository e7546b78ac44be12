"""Join of near-duplicate documents by the Jaccard similarity of their five-word shingles.

1. Documents with the same set of shingles collapse into one representative; copies are
   counted and never compared.
2. Each representative gets a MinHash signature.  Representatives that agree on one band of it
   meet in a bucket.  There their signatures are compared a few values at a time, and a pair is
   dropped as soon as the posterior probability that it reaches the threshold is below a
   tolerance (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing", 2012).
3. The pairs left link representatives into clusters, of which each bucket reports only a
   spanning forest.  Inside a cluster the shingle sets are compared exactly.

Buckets and clusters of any size are split into chunks, and each pair of chunks is its own
group of bounded size, so neither copies nor near copies gather in one task and no list of
pairs is ever written.  Counting the links of m different near copies takes m squared
comparisons, as matrix products spread over those groups.

Words are runs of letters and digits in lower case.  A text of fewer than five words is one
shingle; texts without words, null ones included, are copies of nothing and stay alone.
Repeated rows are copies.  Identifiers may be numbers or text and may repeat with other texts; a null one
never names a class that has another.  An empty table gives an empty one.  Columns other than the
identifier and the text play no part, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.columns import attach, text_key
from landledger.operators.components import connected_components
from landledger.session import staged
from landledger.sources.tables import table_path

WORDS = re.compile(r"\w+")
SHINGLE = 5
THRESHOLD = 0.8
#: 26 bands of 5 values: a pair at the threshold shares none of them once in 30,000 times.
BANDS, ROWS = 26, 5
HASHES = BANDS * ROWS
#: Values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 10, 1e-4
CHUNK = 400
PRIME = np.uint64((1 << 61) - 1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words."""
    words = WORDS.findall((text or "").lower())
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh64_intdigest(" ".join(words))], dtype=np.uint64)
    each = np.array([hash_of(w) for w in words], dtype=np.uint64)
    n = len(words) - SHINGLE + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for place in range(SHINGLE):
        mixed = (mixed ^ each[place : place + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


@lru_cache(maxsize=200_000)
def hash_of(word: str) -> int:
    return xxhash.xxh64_intdigest(word)


@lru_cache(maxsize=1)
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return (
        rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1),
        rng.integers(0, 1 << 63, HASHES, dtype=np.uint64),
    )


def signature(hashes: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values: the least high half of each multiply-and-add hash."""
    a, b = _multipliers()
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(hashes), 4096):  # bounds the memory of long texts
        part = hashes[start : start + 4096]
        mixed = ((part[None, :] * a[:, None] + b[:, None]) >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, mixed.min(axis=1), out=least)
    return least


@lru_cache(maxsize=1)
def least_matches() -> list[tuple[int, int]]:
    """After how many values compared how many must agree for a pair to stay.

    With a uniform prior, the similarity after m agreements among n has a Beta(m+1, n-m+1)
    distribution; its tail above the threshold is a binomial sum.
    """

    def posterior(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * THRESHOLD**k * (1 - THRESHOLD) ** (n + 1 - k) for k in range(m + 1))

    return [(n, next(m for m in range(n + 1) if posterior(m, n) >= TOLERANCE)) for n in range(STEP, HASHES + 1, STEP)]


def likely_pairs(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs that no step of the comparison dropped."""
    agree = np.zeros((len(left), len(right)), dtype=np.uint8)
    first = STEP
    for i in range(first):
        agree += left[:, i, None] == right[None, :, i]
    stays = agree >= least_matches()[0][1]
    a, b = np.nonzero(np.triu(stays, 1) if same else stays)
    matches = agree[a, b].astype(np.int32)
    for n, least in least_matches()[1:]:
        matches += (left[a, n - STEP : n] == right[b, n - STEP : n]).sum(axis=1)
        keep = matches >= least
        a, b, matches = a[keep], b[keep], matches[keep]
    return a, b


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[int]:
    """Places in ``a``, ``b`` of the pairs that join two groups of the ``n`` rows not yet joined."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            kept.append(k)
            if len(kept) == n - 1:
                break
    return kept


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), dtype=np.float32)

    def incidence(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        held = np.zeros((len(sets), len(columns)), dtype=np.float32)
        for row, values in enumerate(sets):
            place = np.searchsorted(columns, values)
            place[place == len(columns)] = 0
            held[row, place[columns[place] == values]] = 1
        return held

    for start in range(0, len(common), 8192):
        columns = common[start : start + 8192]
        total += incidence(left, columns) @ incidence(right, columns).T
    return total


def _chunk_pairs(rows: DataFrame, group: list[str], member: str) -> DataFrame:
    """``rows`` dealt to pairs of chunks, so that any two rows of a group meet once.

    Adds ``pair``, the two chunk numbers, and ``chunk``, the row's own.  Groups of one row go.
    """
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    chunks = F.ceil(F.col("_n") / CHUNK).cast("int")
    chunk = F.pmod(F.xxhash64(member, F.lit(1)), chunks).cast("int")
    others = F.sequence(F.lit(0), F.col("_chunks") - 1)
    # Dealt out anew: joined straight after its aggregate, a hot group could not be split.
    return (
        rows.join(sizes.repartition(F.xxhash64(*group)), group)
        .withColumn("_chunks", chunks)
        .withColumn("chunk", chunk)
        .withColumn("_other", F.explode(others))
        .withColumn("pair", F.array(F.least("chunk", "_other"), F.greatest("chunk", "_other")))
        .drop("_n", "_chunks", "_other")
    )


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows sorted by ``keys``, also where they run over several batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        ids = rows[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield rows.iloc[start:end]
        rest = rows.iloc[cuts[-1] :]
    if rest is not None and len(rest):
        yield rest


def _grouped(rows: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """``function`` on each group of ``keys``; small groups share a pass instead of one call each."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = [], 0
        for group in _runs(batches, keys):
            if len(group) > 1 and (part := function(group)) is not None and len(part):
                found.append(part)
                n += len(part)
            if n > 50_000:
                yield pd.concat(found)
                found, n = [], 0
        if found:
            yield pd.concat(found)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def _matrix(values: pd.Series, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=dtype).reshape(len(values), -1)


def _sides(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """Row numbers of the two chunks of a group; the same ones when it holds one chunk."""
    low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
    chunk = group["chunk"].to_numpy()
    return np.flatnonzero(chunk == low), np.flatnonzero(chunk == high), low == high


def _likely_links(group: pd.DataFrame) -> pd.DataFrame:
    signatures = _matrix(group["signature"], "<u4")
    left, right, same = _sides(group)
    a, b = likely_pairs(signatures[left], signatures[right], same)
    a, b = left[a], right[b]
    kept = _forest(a, b, len(group))
    ids = group["node"].to_numpy()
    return pd.DataFrame({"src": ids[a[kept]], "dst": ids[b[kept]]})


def _exact_links(group: pd.DataFrame) -> pd.DataFrame | None:
    """Per document its linked copies in this group, and links that join the group's clusters."""
    left, right, same = _sides(group)
    if not len(left) or not len(right):
        return None
    sets = [np.frombuffer(s, dtype="<u8") for s in group["shingles"]]
    signatures = _matrix(group["signature"], "<u4")
    likely = np.zeros((len(left), len(right)), dtype=bool)
    likely[likely_pairs(signatures[left], signatures[right], same)] = True
    if not likely.any():
        return None
    sizes = np.array([len(s) for s in sets])
    shared = shared_counts([sets[i] for i in left], [sets[i] for i in right])
    union = sizes[left][:, None] + sizes[right][None, :] - shared
    linked = likely & (shared >= THRESHOLD * union - 1e-6)
    copies, n = group["copies"].to_numpy(), np.zeros(len(group), dtype=np.int64)
    n[left] += linked @ copies[right]
    n[right] += linked.T @ copies[left]
    a, b = np.nonzero(linked)
    a, b = left[a], right[b]
    kept = _forest(a, b, len(group))
    ids = group["node"].to_numpy()
    some = np.flatnonzero(n)
    counts = pd.DataFrame({"src": ids[some], "dst": ids[some], "n": n[some]})
    return pd.concat([counts, pd.DataFrame({"src": ids[a[kept]], "dst": ids[b[kept]], "n": 0})])


def fingerprints(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``text_key`` and ``same``, a 128-bit key of its shingle set; null for texts without words."""
    kind = docs.schema[doc].dataType

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            same = [xxhash.xxh128_digest(s.tobytes()) if len(s) else None for s in sets]
            signed = [signature(s).tobytes() if len(s) else None for s in sets]
            yield pd.DataFrame({"doc": batch["doc"], "text_key": batch["text_key"], "same": same, "signature": signed})

    # As text, because pandas would turn whole numbers among nulls into floating-point ones.
    rows = docs.select(F.col(doc).cast("string").alias("doc"), text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    return rows.mapInPandas(keys, "doc string, text_key long, same binary, signature binary").withColumn("doc", F.col("doc").cast(kind))


def classified(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc``, ``text_key``, ``n_links`` and ``leader``.

    ``leader`` holds the ``doc`` and ``text_key`` of the document that stands for the class.
    """
    marked = staged(fingerprints(docs, doc, text), "near_duplicates")
    classes = (
        marked.where(F.col("same").isNotNull())
        .groupBy("same")
        .agg(
            F.min(F.struct(F.col("doc").isNull().alias("nameless"), "doc", "text_key")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.any_value("signature").alias("signature"),
        )
    )
    kinds = staged(classes.withColumn("node", F.monotonically_increasing_id()), "near_duplicates")
    reps = kinds.select("node", "copies", "signature")

    width = 4 * ROWS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * width + 1, F.lit(width)))
    )
    buckets = _chunk_pairs(reps.select("node", F.explode(bands).alias("bucket")), ["bucket"], "node")
    pair = [F.col("pair")[0].alias("low"), F.col("pair")[1].alias("high"), "chunk"]
    met = buckets.select("node", "bucket", *pair).join(reps.select("node", "signature"), "node")
    likely = _grouped(met, ["bucket", "low", "high"], _likely_links, "src long, dst long")
    clusters = staged(connected_components(likely), "near_duplicates")

    members = kinds.join(clusters, "node").withColumnRenamed("component", "cluster")
    dealt = _chunk_pairs(members.select("node", "copies", "signature", "cluster"), ["cluster"], "node")
    wanted = members.select("node", F.col("first.doc").alias("_doc"), F.col("first.text_key").alias("_key"))
    texts = docs.select(F.col(doc).alias("doc"), text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    chosen = texts.join(wanted, F.col("doc").eqNullSafe(F.col("_doc")) & F.col("text_key").eqNullSafe(F.col("_key")))
    sets = staged(chosen.select("node", "text").mapInPandas(_with_shingles, "node long, shingles binary"), "near_duplicates")
    links = staged(
        _grouped(
            dealt.select("node", "copies", "signature", "cluster", *pair).join(
                sets.groupBy("node").agg(F.any_value("shingles").alias("shingles")), "node"
            ),
            ["cluster", "low", "high"],
            _exact_links,
            "src long, dst long, n long",
        ),
        "near_duplicates",
    )
    joined = staged(connected_components(links.where("src != dst").select("src", "dst")), "near_duplicates")
    leaders = joined.join(kinds.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("leader"))
    led = joined.join(leaders.repartition(F.xxhash64("component")), "component").select("node", "leader")
    near = links.where("src = dst").groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("n"))
    known = attach(attach(kinds.select("same", "node", "first", "copies"), near, "node"), led, "node").select(
        "same", F.coalesce("leader", "first").alias("leader"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    )
    alone = F.struct(F.col("doc").isNull().alias("nameless"), "doc", "text_key")
    return marked.join(known, "same", "left").select(
        "doc", "text_key", F.coalesce("leader", alone).alias("leader"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc``, ``class_id`` and ``n_links``.

    ``class_id`` is the smallest identifier among the documents it is linked with, directly or
    through others; ``n_links`` counts the documents of similarity 0.8 or more, copies included.
    """
    return classified(docs, doc, text).select(F.col("doc").alias(doc), F.col("leader.doc").alias("class_id"), "n_links")


def _with_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["node"], "shingles": [shingles(t).tobytes() for t in batch["text"]]})


def without_near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest identifier.

    Of rows that repeat an identifier and text one stays.  Texts that share an identifier are judged one by one.
    """
    known = staged(classified(docs, doc, text), "near_duplicates")
    keys = ["doc", "text_key"]
    is_leader = F.col("doc").eqNullSafe(F.col("leader.doc")) & F.col("text_key").eqNullSafe(F.col("leader.text_key"))
    gone = known.where(~is_leader).select(*keys).distinct()
    repeated = staged(known.where(is_leader).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys), "near_duplicates")
    rows = docs.select(F.col(doc).alias("doc"), text_key(F.col(text)).alias("text_key"), F.struct("*").alias("row"))
    left = _among(rows, gone, "left_anti")
    if repeated.isEmpty():  # saves shuffling the texts again
        return left.select("row.*")
    once = _among(left, repeated, "left_semi").dropDuplicates(keys)
    return _among(left, repeated, "left_anti").unionByName(once).select("row.*")


def _among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows whose identifier and text are (``left_semi``) or aren't (``left_anti``) in ``keys``; nulls match."""
    sought = keys.toDF("_doc", "_key")
    return rows.join(sought, F.col("doc").eqNullSafe(F.col("_doc")) & F.col("text_key").eqNullSafe(F.col("_key")), how)


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document and how many documents it resembles."""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))
