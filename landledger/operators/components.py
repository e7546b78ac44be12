"""Connected components of an edge list, as rounds of DataFrame aggregates and joins.

The alternating large-star / small-star method (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) rewires the graph each round so that every node ends up
linked straight to the smallest node of its component.  A round is two ``min`` aggregates
(map-side combined) and two joins of edges against one row per node.  The aggregate is dealt
out anew before it is joined: only then does adaptive skew handling split a node that holds
a third of all edges.  No neighbour list is ever collected.

Each round's edges are written as Parquet under the session's checkpoint folder and read
back, which cuts the lineage: a lost executor recomputes at most one round.  The input
edges are written the same way first.  A round's folder is removed once the next round is
written (this run made it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.session import new_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with ``hi > lo``; self-loops and repeats dropped."""
    return (
        edges.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _smallest(edges: DataFrame, node: str, neighbour: str) -> DataFrame:
    """``node`` and ``m``, its smallest neighbour.

    Joined straight away, the aggregate would keep its partitioning, and Spark splits a hot
    partition only where both sides of a join are shuffled for it.
    """
    return edges.groupBy(node).agg(F.min(neighbour).alias("m")).repartition(F.xxhash64(node))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = _smallest(both, "u", "v").select("u", F.least("u", "m").alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    return _canonical(larger.join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = _smallest(edges, "hi", "lo")
    moved = edges.join(smallest, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return _canonical(moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node links to at most one smaller node, and that node links to no smaller one."""
    roles = edges.select(F.col("hi").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    offending = roles.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        (F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))
    )
    return offending.limit(1).count() == 0


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node named by an edge; component = smallest node id.

    Nodes must be non-null integers.  Nodes without edges are not listed.
    """
    spark = edges.sparkSession
    folder = new_checkpoint_dir(spark, "connected_components")
    # The input is written once, so whatever computed it runs once, not once per use.
    previous_path = f"{folder}/input"
    _canonical(edges.select(F.col(src).alias("hi"), F.col(dst).alias("lo")).where(
        F.col("hi").isNotNull() & F.col("lo").isNotNull()
    )).write.parquet(previous_path)
    current = spark.read.parquet(previous_path)
    round_no = 0
    while not _is_star_forest(current):
        path = f"{folder}/round={round_no}"
        _small_star(_large_star(current)).write.parquet(path)
        current = spark.read.parquet(path)
        _delete(spark, previous_path)
        previous_path = path
        round_no += 1
    centres = current.select(F.col("lo").alias("node")).distinct().select("node", F.col("node").alias("component"))
    leaves = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return leaves.unionByName(centres)
