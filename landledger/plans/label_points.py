"""Where the labels of map features fit best: inside the shape, as far from its edges as possible.

Every feature is worked out by itself in the task that reads it, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.inner_points import innermost
from landledger.sources.tables import read_table


def _points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            best = None
            if row.kind == "point" and row.xs is not None and len(row.xs):
                best = (row.xs[0], row.ys[0], 0.0)
            elif row.kind == "polygon" and row.xs is not None:
                cuts = np.cumsum(row.ring_sizes)[:-1]
                rings = list(zip(np.split(row.xs, cuts), np.split(row.ys, cuts), strict=True))
                first = 0
                for n_rings in row.part_rings:
                    best = innermost(rings[first : first + n_rings], best[2] if best else 0.0) or best
                    first += n_rings
            found.append((row.row_id, *(best or (None, None, None))))
        yield pd.DataFrame(found, columns=["row_id", "x", "y", "clearance"])


def feature_label_points(features: DataFrame) -> DataFrame:
    """``row_id``, ``x``, ``y`` and ``clearance``, the distance to the nearest edge, of every feature.

    The clearance falls short of the greatest possible by less than 1%.  A point feature is its own
    label point with clearance 0; a null shape, or one without area, has nulls.
    """
    rings = F.flatten("shape.parts")
    vertices = F.flatten(rings)
    return features.select(
        "row_id",
        "shape.kind",
        F.transform(vertices, lambda v: v["x"]).alias("xs"),
        F.transform(vertices, lambda v: v["y"]).alias("ys"),
        F.transform(rings, lambda ring: F.size(ring)).alias("ring_sizes"),
        F.transform("shape.parts", lambda part: F.size(part)).alias("part_rings"),
    ).mapInPandas(_points, "row_id long, x double, y double, clearance double")


def feature_label_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_label_points(read_table(spark, data_dir, "layer_features", columns=["row_id", "shape"]))
