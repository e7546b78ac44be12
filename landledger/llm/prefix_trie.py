"""The prefix trie of conversations: which first turns they share, and how many tokens sharing saves.

A turn is told by a digest of its role and text, so a conversation is a path of digests.  Sorted by
path, the conversations below any trie node lie side by side.  Spark cuts the sorted paths into
shards of bounded size, also inside a group of equal conversations.  Only nodes on the path of a
shard's first conversation can have members in several shards: the trie of these paths, the
skeleton, is broadcast.  Each shard finishes all other nodes in one pass over its sorted rows and
returns partial sums for skeleton nodes, which are then added up.

The driver holds the skeleton alone, one path per ``TURNS_PER_SHARD`` turns.  The shards and their
results are written under the checkpoint folder, so a lost task is run again from there.

Turns go by their number, null first, then by digest.  A null role or text counts as empty.  Turns
without a conversation are left out, repeated turns count each time, an empty table has no nodes,
and columns beside the four that are read don't matter.  Texts of any length are digested whole.  A
conversation is one row of 20 bytes a turn while it is sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.session import staged

#: Bytes that tell a turn.
DIGEST = 16
#: Turns that one task sorts and finishes.
TURNS_PER_SHARD = 500_000
#: Identifiers that one row of a skeleton node's list of ends holds.
ENDS_PER_ROW = 500
WORD = r"[^\x20\x09-\x0D]+"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
COLUMNS = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, each with its ``digest`` and number of ``words``, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The role's length keeps its end apart from the text.
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn")
    )
    ordered = F.array_sort(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("turns")
    )


def shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // DIGEST
    return next(d for d in range(most // DIGEST) if a[d * DIGEST : (d + 1) * DIGEST] != b[d * DIGEST : (d + 1) * DIGEST])


@dataclass
class Skeleton:
    """The trie of the shards' first paths; nodes are numbered so that a parent comes before its children."""

    paths: list[bytes]
    #: For each path the numbers of its nodes by depth.
    nodes: list[list[int]] = field(default_factory=list)
    parents: list[int | None] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        for before, path in pairwise([None, *self.paths]):
            nodes = [] if before is None else self.nodes[-1][: shared(before, path) + 1]
            for depth in range(len(nodes), len(path) // DIGEST + 1):
                self.parents.append(nodes[-1] if nodes else None)
                self.depths.append(depth)
                nodes.append(len(self.parents) - 1)
            self.nodes.append(nodes)

    def along(self, shard: int, path: bytes) -> list[int]:
        """The nodes that ``path``, which lies in ``shard``, has in common with the skeleton."""
        neighbours = range(shard, min(shard + 2, len(self.paths)))
        return max((self.nodes[k][: shared(self.paths[k], path) + 1] for k in neighbours), key=len)


@dataclass
class Node:
    """A trie node while the rows below it are read."""

    first_row: int
    words: int
    skeleton: int | None
    conv_id: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    #: Where the finished children stand in the output.
    children: list[int] = field(default_factory=list)


def digest_of(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def finish_shard(shard: int, rows: list[tuple[bytes, int, list[int]]], skeleton: Skeleton) -> Iterator[dict]:
    """The finished nodes of a shard and its part of the skeleton's; ``rows`` are path, conversation and words, sorted."""
    finished: list[dict] = []
    open_nodes: list[Node] = []

    def close(row: int) -> Iterator[dict]:
        node, depth = open_nodes.pop(), len(open_nodes)
        n_convs = row - node.first_row
        if open_nodes:
            above = open_nodes[-1]
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
        sums = {"conv_id": node.conv_id, "depth": depth, "n_convs": n_convs, "n_children": node.n_children}
        if node.skeleton is None:
            n_leaves, saved = node.n_leaves or 1, node.saved + (n_convs - 1) * node.words
            above.n_children += 1
            above.n_leaves += n_leaves
            above.saved += saved
            above.children.append(len(finished))
            finished.append(sums | {"n_leaves": n_leaves, "saved_tokens": saved, "ends_sha256": digest_of(node.ends)})
            for child in node.children:
                finished[child]["parent_conv_id"] = node.conv_id
            return
        for child in node.children:
            finished[child]["parent"] = node.skeleton
        yield sums | {"node": node.skeleton, "words": node.words, "n_leaves": node.n_leaves, "saved_tokens": node.saved}
        for k in range(0, len(node.ends), ENDS_PER_ROW):
            yield {"node": node.skeleton, "shard": shard, "place": k, "ends": ",".join(map(str, node.ends[k : k + ENDS_PER_ROW]))}

    before = b""
    for number, (path, conv_id, words) in enumerate(rows):
        while len(open_nodes) > shared(before, path) + 1:
            yield from close(number)
        if len(open_nodes) <= len(words):
            known = skeleton.along(shard, path)
            for depth in range(len(open_nodes), len(words) + 1):
                node = known[depth] if depth < len(known) else None
                open_nodes.append(Node(number, int(words[depth - 1]) if depth else 0, node))
        last = open_nodes[-1]
        last.ends.append(conv_id)
        last.conv_id = conv_id if last.conv_id is None else min(last.conv_id, conv_id)
        before = path
    while open_nodes:
        yield from close(len(rows))
    yield from finished


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each node's list of ends, whose parts come in order; only one part is held at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for of, part in zip(batch["node"], batch["ends"], strict=True):
            if of == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = of, hashlib.sha256()
            digest.update(part.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"], dtype=object)
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"], dtype=object)


def _whole(skeleton: Skeleton, sums: dict[int, dict], digests: dict[int, str]) -> list[tuple]:
    """The skeleton's nodes from the sums over all shards, children before parents."""
    for number in reversed(range(len(skeleton.parents))):
        node, parent = sums[number], skeleton.parents[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if parent is not None:
            above = sums[parent]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return [
        (
            sums[number]["conv_id"],
            skeleton.depths[number],
            None if parent is None else sums[parent]["conv_id"],
            *[sums[number][name] for name in SUMS],
            digests.get(number, digest_of([])),
            number,
        )
        for number, parent in enumerate(skeleton.parents)
    ]


def prefix_trie(paths: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per node of the trie of ``paths`` (as ``conversation_paths`` gives them, with integer identifiers).

    ``conv_id``, the smallest of the node's conversations, and ``depth`` tell the node; the root has
    depth 0.  ``parent_conv_id`` belongs to its parent.  ``n_convs`` conversations start with it, it
    has ``n_children``, and ``n_leaves`` of the nodes below it, or itself, have none.
    ``saved_tokens`` are the words that need not be read again below it when shared turns are read
    once.  ``ends_sha256`` digests the conversations that end there, ascending and comma-joined.
    """
    spark = paths.sparkSession
    hexed = F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")
    flat = staged(paths.select("conv_id", F.unhex(hexed).alias("path"), F.col("turns.words").alias("words")), "prefix_trie")
    size = flat.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = staged(
        flat.repartitionByRange(max(1, math.ceil(size / turns_per_shard)), "path", "conv_id").withColumn("part", F.spark_partition_id()),
        "prefix_trie",
    )
    firsts = sorted((tuple(r.first), r.part) for r in shards.groupBy("part").agg(F.min(F.struct("path", "conv_id")).alias("first")).collect())
    number_of = {part: number for number, (_, part) in enumerate(firsts)}
    skeleton = Skeleton([bytes(path) for (path, _), _ in firsts])
    sent = spark.sparkContext.broadcast((number_of, skeleton))

    names = ["node", "parent", "shard", "place", "ends", "words", *COLUMNS]
    texts = {"ends", "ends_sha256"}

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        number_of, skeleton = sent.value
        shard = number_of[rows["part"].iloc[0]]
        ordered = sorted(zip(rows["path"], rows["conv_id"].tolist(), rows["words"], strict=True), key=lambda row: row[:2])
        found = pd.DataFrame(finish_shard(shard, ordered, skeleton), columns=names)
        return found.astype({name: object if name in texts else "Int64" for name in names})

    found = staged(
        shards.groupBy("part").applyInPandas(finish, ", ".join(f"{n} {'string' if n in texts else 'long'}" for n in names)), "prefix_trie"
    )
    partial = found.where("node is not null and ends is null").groupBy("node")
    sums = partial.agg(F.min("conv_id").alias("conv_id"), F.first("words").alias("words"), *[F.sum(c).alias(c) for c in SUMS])
    ends = found.where("ends is not null").select("node", "shard", "place", "ends")
    digests = ends.repartition("node").sortWithinPartitions("node", "shard", "place").mapInPandas(_digests, "node long, ends_sha256 string")
    whole = _whole(skeleton, {r.node: r.asDict() for r in sums.collect()}, dict(digests.collect()))
    kinds = ", ".join(f"{c} {'string' if c in texts else 'long'}" for c in COLUMNS)
    top = spark.createDataFrame(whole, f"{kinds}, number long")
    above = F.broadcast(top.select(F.col("number").alias("parent"), F.col("conv_id").alias("above")))
    rest = found.where("node is null").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return top.select(*COLUMNS).unionByName(rest.select(*COLUMNS))
