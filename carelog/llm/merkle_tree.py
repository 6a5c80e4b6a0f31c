"""A hash tree over a dataset, and the versions of it that changed rows make.

Rows are the leaves, in order, of one tree for each group; the roots of the groups are the leaves of the
top tree, whose root stands for the whole dataset. Up to ``FAN`` neighbours have one parent.

A changed row makes a new version of the tree. It copies only the nodes from its leaf up to the root;
all others are shared with the tree it comes from, so a version is one short list of digests.

Leaves are cut into aligned blocks: all those under one node ``HEIGHT`` levels up. A task builds the nodes
over a block, and the blocks' roots are the leaves of the next round, a few thousand times fewer. Then the
rounds are gone through from the top down: every block is told what lies beside the path from its own root
upwards, and with that each of its leaves has its proof and each changed one its version.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelog.llm.storage import stored

FAN = 8
HEIGHT = 4
BLOCK = FAN**HEIGHT
#: Characters of a digest.
DIGEST = 64

TEXTS = pa.list_(pa.string())


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, in lower-case hex: each as its length in bytes, a colon and its text,
    or as - if null, so that no two different rows are hashed as the same text."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class BlockTree:
    """The nodes over one block of leaves."""

    def __init__(self, leaves: list[str], size: int):
        """``size`` leaves are in the whole tree; the block is a tree of its own if there are no others."""
        height = 0
        while height < HEIGHT and FAN**height < size:
            height += 1
        #: Per level from below: the digests of each parent's children, joined.
        self.families: list[list[str]] = []
        for _ in range(height):
            self.families.append(["".join(leaves[i:i + FAN]) for i in range(0, len(leaves), FAN)])
            leaves = [digest(family) for family in self.families[-1]]
        self.root, = leaves

    def proof(self, place: int) -> list[str]:
        """What lies beside the path from a leaf to the root: on each level the siblings before and
        those after it."""
        beside = []
        for families in self.families:
            place, nth = divmod(place, FAN)
            family = families[place]
            beside += [family[:nth * DIGEST], family[(nth + 1) * DIGEST:]]
        return beside


def copied_path(leaf: str, proof: list[str]) -> list[str]:
    """The nodes that a version with another leaf does not share: the leaf and those above it."""
    path = [leaf]
    for before, after in zip(proof[::2], proof[1::2]):
        path.append(digest(before + path[-1] + after))
    return path


def in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted in ranges, whatever a tree's share of them; only the number of a tree's rows in
    each range is then added up by tree.
    """
    part = F.shiftright("at", 33).alias("part")  # the task that wrote the row
    dealt = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id()), "ordered").withColumn("part", part)
    whole = Window.partitionBy("tree")
    ranges = (dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .withColumns({"size": F.sum("n").over(whole), "before": F.sum("n").over(
                  whole.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
                  - F.col("n")}))
    return (dealt.join(ranges, ["tree", "part"])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before"))
            .drop("part", "at", "first", "n", "before"))


def block_roots(nodes: DataFrame) -> DataFrame:
    """The nodes ``HEIGHT`` levels further up, or the root of a smaller tree."""

    def climb(key: tuple, block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        root = BlockTree(block.sort_by("place")["digest"].to_pylist(), size).root
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()],
                         "size": [-(-size // BLOCK)], "digest": [root]})

    return (nodes.select("tree", "place", "size", "digest", block_of("place"))
            .groupBy("tree", "block").applyInArrow(climb, "tree string, place long, size long, digest string"))


def block_of(place: str) -> Column:
    return F.floor(F.col(place) / BLOCK).cast("long").alias("block")


def rounds(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the roots of their blocks, and so on up to one root for each tree."""
    out = [leaves]
    most = leaves.agg(F.max("size")).first()[0] or 0
    while len(out) == 1 or most > 1:
        out.append(stored(block_roots(out[-1]), "nodes"))
        most = -(-most // BLOCK)
    return out


def with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof`` up to the root of the dataset, the ``roots`` over them and, where
    they have a ``changed`` digest, their ``version``. ``above`` has proof and roots of the round above."""
    if "changed" not in nodes.columns:
        nodes = nodes.withColumn("changed", F.lit(None).cast("string"))
    kept = [name for name in nodes.columns if name != "size"]

    def descend(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = BlockTree(block["digest"].to_pylist(), block["size"][0].as_py())
        further, roots = (upper[name][0].as_py() for name in ("proof", "roots"))
        proofs = [tree.proof(place) + further for place in range(len(block))]
        versions = [copied_path(leaf, proof) if leaf else None
                    for leaf, proof in zip(block["changed"].to_pylist(), proofs)]
        block = block.select(kept)
        for name, values in (("proof", proofs), ("version", versions), ("roots", [roots] * len(block))):
            block = block.append_column(name, pa.array(values, TEXTS))
        return block

    types = ", ".join(f"{name} {nodes.schema[name].dataType.simpleString()}" for name in kept)
    return (nodes.withColumn("block", block_of("place")).groupBy("tree", "block")
            .cogroup(above.select("tree", "place", "proof", "roots").groupBy("tree", "place"))
            .applyInArrow(descend, f"{types}, proof array<string>, version array<string>, "
                                   "roots array<string>"))


def descended(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with proofs, given those of the highest."""
    for nodes in reversed(levels[:-1]):
        above = with_proofs(nodes, above)
    return above


def with_versions(rows: DataFrame, key: str, group: str, leaf: str, changed: str) -> DataFrame:
    """One row per row of ``rows``: its ``key`` and ``leaf``, the roots of its group's tree (``subroot``)
    and of the dataset (``root``), its ``proof`` and its ``version``.

    ``leaf`` and ``changed`` name columns with digests: of the row as it is, and as it is changed.
    Leaves are in order of their key, nulls first; rows that share a key are in order of their digests.
    Groups are in order of their name as text, that of null first. ``proof`` lists, level by level from
    below, the joined digests of the siblings before and of those after the path to the root.
    ``version`` lists the nodes that the tree with this one row changed does not share with the tree of
    all rows: from the row's leaf to the root. It is null where ``changed`` is. An empty table gives an
    empty result; other columns are left out.
    """
    name = F.col(group).cast("string")
    slim = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"), F.col(key).alias("key"),
        F.col(leaf).alias("digest"), F.col(changed).alias("changed")), "leaves")
    levels = rounds(in_order(slim, ["key", "digest", "changed"]))
    top = rounds(in_order(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"),
                                            "digest"), ["member"]))
    members = descended(top, top[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"),
                                            F.array("digest").alias("roots")))
    subroots = stored(members.select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
        F.concat(F.array("digest"), "roots").alias("roots")), "roots")
    return descended(levels, subroots).select(
        "key", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"),
        F.col("roots")[1].alias("root"), "proof", "version")
