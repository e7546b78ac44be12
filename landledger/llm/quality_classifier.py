"""Quality scores by a vote of the nearest labelled documents.

Texts become counts of hashed byte trigrams and a share of words that repeat the one before, weighted
by inverse document frequency.  A truncated singular value decomposition of a bounded sample of
labelled texts turns them into latent-semantic vectors.  The sample's vectors are sent to every
task, which computes the exact cosine of each of its documents with all of them, a block at a
time, and weights the labels of the nearest by similarity.

A text without content (null or empty) has no neighbours and gets the even score 0.5, as does
every text when nothing is labelled.  Repeated rows get equal scores; labels without a value are
ignored, and of repeated labels the largest counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.sources.tables import table_path

#: Labelled documents of each class that are compared with every document.
SAMPLE_PER_CLASS = 2_000
TERMS = 4096
DIMENSIONS = 64
NEIGHBOURS = 25
#: A cosine counts with this power, so close neighbours outweigh the rest.
SHARPNESS = 4
PREDICTED_FROM = 0.3
FOLDS = 5
#: What the one term for repeated words weighs against the thousands for trigrams.
REPEAT_WEIGHT = 8


def term_counts(text: str | None) -> np.ndarray:
    """Hashed byte trigrams; the last term is the percentage of words equal to the one before.

    The percentage is damped in short texts, where one such word is chance.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    counts = np.zeros(TERMS + 1, dtype=np.float32)
    for start in range(0, max(len(data) - 2, 0), 1 << 20):  # bounds the memory of long texts
        part = data[start : start + (1 << 20) + 2].astype(np.uint32)
        trigram = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        counts[:-1] += np.bincount((trigram * np.uint32(2654435761)) >> np.uint32(20), minlength=TERMS)
    words = (text or "").split()
    counts[-1] = 100 * sum(map(eq, words, words[1:])) / (len(words) + 100)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


@dataclass(frozen=True)
class Voters:
    """The labelled sample in latent-semantic space."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> Voters:
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weights[-1] *= REPEAT_WEIGHT
        terms = _unit(np.log1p(counts) * weights)
        # Randomised range finder (Halko, Martinsson and Tropp, 2011), two power steps.
        start = np.random.default_rng(7).standard_normal((terms.shape[1], DIMENSIONS + 16)).astype(np.float32)
        span = terms @ start
        for _ in range(2):
            span = terms @ (terms.T @ np.linalg.qr(span)[0])
        basis = np.linalg.svd(np.linalg.qr(span)[0].T @ terms, full_matrices=False)[2][:DIMENSIONS].T
        return cls(weights, basis, _unit(terms @ basis), labels.astype(np.float32))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row of term counts; higher means label 1 is likelier."""
        vectors = _unit(_unit(np.log1p(counts) * self.weights) @ self.basis)
        cosine = np.clip(vectors @ self.vectors.T, 0, 1)
        k = min(NEIGHBOURS, cosine.shape[1])
        nearest = np.argpartition(cosine, -k, axis=1)[:, -k:]
        votes = np.take_along_axis(cosine, nearest, axis=1) ** SHARPNESS
        total = votes.sum(axis=1)
        agreed = (votes * self.labels[nearest]).sum(axis=1)
        return np.clip(np.divide(agreed, total, out=np.full(len(total), 0.5, dtype=np.float32), where=total > 0), 0, 1)


def held_out(doc: Column) -> Column:
    """Documents whose labels are kept for measuring: a fifth, by a checksum of the identifier."""
    return F.coalesce(F.crc32(doc.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, doc: str = "doc_id", text: str = "text", label: str = "quality") -> Voters | None:
    """Voters from up to ``SAMPLE_PER_CLASS`` documents of each label that are not held out."""
    usable = (
        labels.where(~held_out(F.col(doc)) & F.col(label).isin(0, 1))
        .groupBy(doc)
        .agg(F.max(label).cast("int").alias("_label"))
    )
    picked = [
        usable.where(F.col("_label") == value).orderBy(F.xxhash64(doc), doc).limit(SAMPLE_PER_CLASS) for value in (0, 1)
    ]
    sample = docs.select(doc, text).join(F.broadcast(picked[0].unionByName(picked[1])), doc).select(text, "_label")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [term_counts(t).tobytes() for t in batch.iloc[:, 0]]
            yield pd.DataFrame({"label": batch["_label"], "counts": counts})

    rows = sample.mapInPandas(counted, "label int, counts binary").collect()
    if not rows:
        return None
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), dtype=np.float32).reshape(len(rows), -1)
    return Voters.fit(counts, np.array([r["label"] for r in rows]))


def score(docs: DataFrame, voters: Voters | None, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc`` and the ``score`` of its text."""
    if voters is None:
        return docs.select(doc, F.lit(0.5).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(voters)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                block = batch.iloc[start : start + 500]
                counts = np.stack([term_counts(t) for t in block["text"]])
                yield pd.DataFrame({doc: block[doc], "score": sent.value.score(counts).astype(float)})

    rows = docs.select(doc, F.col(text).alias("text"))
    return rows.mapInPandas(scored, f"`{doc}` {rows.schema[doc].dataType.simpleString()}, score double")


def quality_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, with the ones whose labels were not used marked."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    voters = fit(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return score(docs, voters).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"),
    )
