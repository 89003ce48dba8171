"""A Merkle tree over the records of a dataset, which shows for every record whether a received copy is the original.

A record's leaf is the SHA-256 digest of its columns. Within a group (``group``, such as a language) leaves
are lined up by ``key``; every ``fanout`` consecutive nodes get a parent, the digest of their digests, until one
node remains, the group's subroot. The subroots, by group value with NULL first, lead to the root in the same way.

Parents keep a copy of their hash state from before each child's slot. To fold a received copy up to the root,
each parent resumes the state before the copy's slot, so only the new digest and the siblings to its right are hashed.

Trees are built in blocks of consecutive nodes, so no task holds a whole group. Hash states can't leave their
process; on the way down, a block makes the states of the parents above it once, for all of its records.

NULL values, and NULL and repeated keys, are allowed: NULL keys come first, equal keys are lined up by their leaves, and equal
records share the digest but not the place. A record alone in its group is the subroot. An empty table
gives an empty result. Columns other than those named are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgate.llm.positions import with_positions
from staffgate.runtime import materialize

BLOCK_NODES = 512


def record_digest(columns: Sequence[str]) -> Column:
    """Digest of a row's values, each as its UTF-8 length, a colon and its text, or as ``-`` if NULL."""
    values = [F.col(f"`{column}`").cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts), 256)


class Block:
    """Consecutive nodes of a tree and ``levels`` levels of parents above them."""

    def __init__(self, nodes: Sequence[bytes], levels: int, fanout: int):
        self.fanout, self.levels = fanout, []
        for _ in range(levels):
            states, parents = [], []
            for at in range(0, len(nodes), fanout):
                state = sha256()
                for child in nodes[at : at + fanout]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, states))
            nodes = parents
        self.root = nodes[0]

    def climb(self, at: int, value: bytes) -> tuple[list[bytes], bytes]:
        """The siblings left and right of node ``at`` on every level, and the block's root if the node were ``value``."""
        siblings = []
        for nodes, states in self.levels:
            first = at - at % self.fanout
            right = b"".join(nodes[at + 1 : first + self.fanout])
            siblings += b"".join(nodes[first:at]), right
            state = states[at].copy()
            state.update(value + right)
            value, at = state.hexdigest().encode(), at // self.fanout
        return siblings, value


class _Shape:
    """How a tree is cut into blocks: each covers ``height`` levels, so at most ``width`` nodes."""

    def __init__(self, fanout: int):
        self.fanout, self.height, self.width = fanout, 1, fanout
        while self.width * fanout <= BLOCK_NODES:
            self.height, self.width = self.height + 1, self.width * fanout

    def block(self, nodes: pd.DataFrame) -> Block:
        """The block of ``nodes``, sorted by position; the tree ends where one node remains."""
        left, levels = int(nodes["group_size"].iat[0]), 0
        while left > 1 and levels < self.height:
            left, levels = -(-left // self.fanout), levels + 1
        return Block([digest.encode() for digest in nodes["digest"]], levels, self.fanout)


def _rounds(leaves: DataFrame, shape: _Shape) -> list[DataFrame]:
    """``leaves`` (``tree``, ``position``, ``group_size``, ``digest``), then the roots of their blocks, up to one node a tree."""
    def root(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        found = shape.block(nodes.sort_values("position")).root.decode()
        return pd.DataFrame([(*key, -(-int(nodes["group_size"].iat[0]) // shape.width), found)])

    rounds = [leaves]
    while not rounds[-1].where("group_size > 1").isEmpty():
        nodes = rounds[-1].select("tree", F.expr(f"position div {shape.width}").alias("position_above"), "position", "group_size", "digest")
        parents = nodes.groupBy("tree", "position_above").applyInPandas(root, "tree string, position long, group_size long, digest string")
        rounds.append(materialize(parents, "merkle-nodes"))
    return rounds


def _descend(nodes: DataFrame, above: DataFrame, shape: _Shape, keep: Sequence[str] = ()) -> DataFrame:
    """Every node's siblings up to the root, its digest there, and the same for ``replacement`` where that is set.

    ``above`` holds the siblings of the nodes' block roots.
    """
    def follow(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty:
            return pd.DataFrame(columns=columns)
        nodes = nodes.sort_values("position", ignore_index=True)
        block, upper = shape.block(nodes), list(above["proof"].iat[0])
        states = [(sha256(left.encode()), right.encode()) for left, right in zip(upper[::2], upper[1::2], strict=True)]
        folded: dict[bytes, str] = {}

        def to_root(value: bytes) -> str:
            if value not in folded:
                top = value
                for before, right in states:
                    state = before.copy()
                    state.update(top + right)
                    top = state.hexdigest().encode()
                folded[value] = top.decode()
            return folded[value]

        climbed = [
            block.climb(at, (digest if replacement is None else replacement).encode())
            for at, (digest, replacement) in enumerate(zip(nodes["digest"], nodes["replacement"], strict=True))
        ]
        return nodes.assign(
            proof=[[sibling.decode() for sibling in siblings] + upper for siblings, _ in climbed],
            folded=[to_root(value) for _, value in climbed], root=to_root(block.root),
        )[columns]

    nodes = nodes if "replacement" in nodes.columns else nodes.withColumn("replacement", F.lit(None).cast("string"))
    nodes = nodes.withColumn("position_above", F.expr(f"position div {shape.width}"))
    columns = ["tree", "position", "digest", *keep, "proof", "folded", "root"]
    kept = [f"`{column}` {nodes.schema[column].dataType.simpleString()}" for column in keep]
    schema = ", ".join(["tree string, position long, digest string", *kept, "proof array<string>, folded string, root string"])
    return nodes.groupBy("tree", "position_above").cogroup(above.groupBy("tree", "position")).applyInPandas(follow, schema)


def audit(
    records: DataFrame, key: str, group: str, columns: Sequence[str], received: Mapping[str, str] | None = None, fanout: int = 2,
) -> DataFrame:
    """Build the tree over ``columns`` of ``records`` and fold every record's received copy up to its root.

    ``received`` maps columns to those that hold the copies' values; columns it leaves out arrived unchanged.
    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` (for each level from the leaf up, the digests left and
    right of the node), ``folded_root`` and ``verified``: whether the copy leads to the root.
    """
    received = dict(received or {})
    shape, changed = _Shape(fanout), F.lit(False)
    for column, copy in received.items():
        changed = changed | ~F.col(f"`{column}`").eqNullSafe(F.col(f"`{copy}`"))
    leaves = materialize(records.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{key}`").cast("string").alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree"),
        record_digest(columns).alias("digest"), F.when(changed, record_digest([received.get(c, c) for c in columns])).alias("replacement"),
    ), "merkle-leaves")

    def lined_up(nodes: DataFrame, *order: str) -> DataFrame:
        ranges = nodes.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
        return materialize(with_positions(materialize(ranges, "merkle-ranges"), "tree", "range", [*order]), "merkle-nodes")

    trees = _rounds(lined_up(leaves, "key", "digest"), shape)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    top = _rounds(lined_up(subroots, "of"), shape)
    above = top[-1].select("tree", "position", F.array().cast("array<string>").alias("proof"))
    for nodes in reversed(top[1:-1]):
        above = _descend(nodes, above, shape)
    of_trees = _descend(top[0], above, shape, keep=["of"])
    subroot = of_trees.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"))
    above = of_trees.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "proof")
    for nodes in reversed(trees[1:-1]):
        above = _descend(nodes, above, shape)
    folded = _descend(trees[0], above, shape, keep=["id"]).join(subroot, "tree")
    return folded.select(
        F.col("id").cast(records.schema[key].dataType).alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
