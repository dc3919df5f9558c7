"""Merkle trees over the rows of a table: one root vouches for all rows, and each row has a proof.

Rows are numbered within their tree. On every level, the first node of each group of siblings
computes the positions of the others from its own and joins them on tree and position; joined,
it gives the parent. From the top down, each group then gets the siblings of the nodes above
it, which with those beside a row make up its proof. Nothing but digests is shuffled, and no
tree, however large, has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.session import materialize


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 as hex text of several values, each written with its length, so that borders count.

    A null is ``-``; any other value is its length in UTF-8 bytes, ``:`` and its text.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that follows from a leaf and its proof; any other leaf gives another root."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Number the rows of each tree from 0 (``at``), add their count (``width``), and tell the greatest count.

    Rows are sorted over all tasks; what comes before a task's rows follows from counts of tasks.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(rows, "numbered")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    parts = materialize(parts, "counts")
    numbered = rows.join(parts, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")
    return numbered, parts.agg(F.max("width")).first()[0] or 0


def _levels(nodes: DataFrame, widest: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Groups of siblings of each level, lowest first, and the root of every tree.

    ``nodes`` has tree, width, at and digest. A group has the position ``at`` of its parent.
    """
    roots = nodes.where("width = 1").select("tree", "digest")
    levels = []
    while widest > 1:
        wide = nodes.where("width > 1")
        heads = wide.where(F.col("at") % arity == 0)
        last = F.least(F.col("at") + arity, "width") - 1
        siblings = heads.select("tree", "width", F.col("at").alias("head"), F.explode(F.sequence("at", last)).alias("at"))
        groups = (
            siblings.join(wide.select("tree", "at", "digest"), ["tree", "at"])
            .groupBy("tree", "width", "head")
            .agg(F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("members"))
            .select(
                "tree",
                F.ceil(F.col("width") / arity).alias("width"),
                (F.col("head") / arity).cast("long").alias("at"),
                "members",
            )
        )
        levels.append(materialize(groups, "level"))
        nodes = levels[-1].select("tree", "width", "at", F.sha2(F.array_join("members", ""), 256).alias("digest"))
        roots = roots.union(nodes.where("width = 1").select("tree", "digest"))
        widest = -(-widest // arity)
    return levels, roots


def _beside(members: str, slot: Column) -> Column:
    """The digests before and after a node among its siblings, each joined to one text."""
    before = F.array_join(F.slice(members, F.lit(1), slot), "")
    after = F.array_join(F.slice(members, slot + 2, F.size(members)), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _proven(leaves: DataFrame, levels: list[DataFrame], arity: int) -> DataFrame:
    """Add ``siblings`` to the leaves of trees, from their own level up to the root."""
    nothing = F.expr("cast(array() as array<struct<before string, after string>>)")
    above = None
    for groups in reversed(levels[1:]):
        if above is not None:
            groups = groups.join(above, ["tree", "at"], "left")
        else:
            groups = groups.withColumn("path", nothing)
        opened = groups.select("tree", "at", "path", "members", F.explode(F.sequence(F.lit(0), F.size("members") - 1)).alias("slot"))
        path = F.concat(F.array(_beside("members", F.col("slot"))), F.coalesce("path", nothing))
        above = opened.select("tree", (F.col("at") * arity + F.col("slot")).alias("at"), path.alias("path"))
    if not levels:
        return leaves.withColumn("siblings", nothing)
    groups = levels[0].withColumn("path", nothing) if above is None else levels[0].join(above, ["tree", "at"], "left")
    groups = groups.select("tree", F.col("at").alias("group"), "members", "path")
    slot = (F.col("at") % arity).cast("int")
    siblings = F.concat(F.array(_beside("members", slot)), F.coalesce("path", nothing))
    joined = leaves.withColumn("group", (F.col("at") / arity).cast("long")).join(groups, ["tree", "group"], "left")
    return joined.withColumn("siblings", F.when(F.col("members").isNotNull(), siblings).otherwise(nothing)).drop("group", "members", "path")


def merkle_proofs(
    records: DataFrame, tree_column: str = "source", order_column: str = "doc_id", digest_column: str = "leaf", arity: int = 16
) -> DataFrame:
    """Add to each row its tree's root (``subroot``), the ``root`` of all trees and its proof (``siblings``).

    Every row is a leaf with the digest in ``digest_column``, best made by ``record_digest``.
    Each value of ``tree_column`` has a tree of its own, its leaves in ascending order of
    ``order_column``; while several nodes are left, each ``arity`` neighbours become the SHA-256
    of their joined digests. The roots of the trees, ordered by the UTF-8 text of their values,
    are joined alike. ``siblings`` lists, from the leaf up to the root, the joined digests
    ``before`` and ``after`` a row's node; ``folded_root`` leads from there to the root.

    Nulls form a tree of their own, which comes first, and come first within a tree. Rows that
    share a place in the order go by digest, so repeated rows don't change the root. The only
    row of a tree is its root. An empty table has no rows and no root. Other columns stay;
    those already named like the three new ones are replaced.
    """
    kept = [F.col(f"`{c}`") for c in records.columns if c not in ("subroot", "root", "siblings")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    rows = records.select(
        tree.alias("tree"), F.col(order_column).alias("place"), F.col(digest_column).alias("digest"), F.struct(*kept).alias("record")
    )
    leaves, widest = _numbered(materialize(rows, "leaves"), "place", "digest")
    levels, subroots = _levels(leaves.select("tree", "width", "at", "digest"), widest, arity)

    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    trees, widest = _numbered(materialize(trees, "trees"), "name")
    upper, roots = _levels(trees.select("tree", "width", "at", "digest"), widest, arity)
    trees = _proven(trees, upper, arity).join(roots.select("tree", F.col("digest").alias("root")), "tree")
    trees = materialize(trees.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("siblings").alias("over")), "roots")

    proven = _proven(leaves, levels, arity).join(trees, "tree")
    return proven.select("record.*", "subroot", "root", F.concat("siblings", "over").alias("siblings"))
