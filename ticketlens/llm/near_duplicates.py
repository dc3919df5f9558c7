"""Near-duplicate documents: SuperMinHash signatures, banding, verification and union-find.

1. Every text becomes its set of word shingles and a SuperMinHash signature. Texts with equal
   sets are one node from here on, so exact copies cost one comparison in all.
2. Nodes that agree on all slots of a band share a bucket. In each bucket, every node is
   compared with one leader: the node whose buckets are the fullest. In a group of edited
   copies that is the text closest to all others, so one comparison a node joins most of the
   group, and the number of comparisons grows with the nodes, never with their pairs.
3. A link counts only if the full shingle sets confirm it. Links are merged by a distributed
   union-find.
4. Nodes outside the largest group of a bucket are then compared with one member of that group.
   Each bucket draws a member of its own, so a node meets as many of them as it has buckets.
   Buckets whose groups have merged draw again.
5. Where a bucket still holds several groups, all pairs across them are compared, in blocks of
   bounded size. Counts of shingles in a few cells bound what two sets can share; only pairs
   that this can't refute need the full sets. After that, every two texts with a common bucket
   are in one group or too different.

With 32 bands of 5 slots, two texts of similarity 0.8 share a bucket with probability
0.999997, of 0.85 with 0.99999999.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.superminhash import signatures
from ticketlens.llm.words import distinct_sets, in_small_batches, mix, shingle_hashes, slices, word_hashes
from ticketlens.session import materialize

#: Cells in which a set's shingles are counted, and nodes in a block of a bucket.
CELLS, BLOCK = 256, 256


def _text_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their bounds, and one key for each whole set."""
    sets, bounds = distinct_sets(*shingle_hashes(*word_hashes(texts), words))
    total = np.cumsum(np.concatenate([np.zeros(1, np.uint64), mix(sets + np.uint64(7))]), dtype=np.uint64)
    keys = mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
    return sets, bounds, keys


def _signed(batches: Iterator[pa.RecordBatch], words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            sets, bounds, keys = _text_sets(batch.column(1), words)
            slots = signatures(sets, bounds, bands * rows).view(np.uint64).reshape(-1, bands, rows)
            band = np.tile(np.arange(bands, dtype=np.uint64), (len(keys), 1))
            for k in range(rows):
                band = mix(band * np.uint64(31) + slots[:, :, k])
            sizes = np.diff(bounds)
            ends = np.arange(len(keys) + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes),
                    pa.array(keys.view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(band.reshape(-1).view(np.int64))),
                ],
                names=["id", "n_shingles", "node", "bands"],
            )


def _shingled(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The full sets of the asked nodes; a repeated id with another text isn't the asked node."""
    for whole in batches:
        for batch in slices(whole, "text"):
            sets, bounds, keys = _text_sets(batch.column(1), words)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))
            same = pa.array(keys.view(np.int64) == batch.column(0).to_numpy(zero_copy_only=False))
            cells = pa.array([_cells(sets[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, cells], names=["node", "shingles", "cells"]).filter(same)


def _cells(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each cell, at most 255."""
    counts = np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _possible(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes of different groups, one from each block, that may be similar enough."""
    for batch in batches:
        found = [np.zeros((2, 0), np.int64)]
        for row in range(batch.num_rows):
            sides = []
            for column in batch.columns:
                members = column[row].values
                node, n, root = (members.field(k).to_numpy() for k in ("node", "n", "root"))
                cells = np.frombuffer(b"".join(members.field("cells").to_pylist()), np.uint8).reshape(-1, CELLS)
                sides.append((node, n, root, cells, n - cells.sum(axis=1, dtype=np.int64)))
            (a, n_a, root_a, cells_a, more_a), (b, n_b, root_b, cells_b, more_b) = sides
            close = np.minimum.outer(n_a, n_b) >= (similarity - 1e-12) * np.maximum.outer(n_a, n_b)
            x, y = np.nonzero(close & (root_a[:, None] != root_b))
            for begin in range(0, len(x), 1 << 14):
                i, j = x[begin : begin + (1 << 14)], y[begin : begin + (1 << 14)]
                common = np.minimum(cells_a[i], cells_b[j]).sum(axis=1, dtype=np.int64) + np.minimum(more_a[i], more_b[j])
                maybe = common >= (similarity - 1e-12) * (n_a[i] + n_b[j] - common)
                found.append(np.sort(np.stack([a[i[maybe]], b[j[maybe]]]), axis=0))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["node", "leader"])


def _grouped(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """The nodes of all buckets with the group (``root``) that each is in."""
    members = entries.select("bucket", "node", "n").join(roots, "node", "left")
    return members.withColumn("root", F.coalesce("root", "node"))


def _across_groups(entries: DataFrame, roots: DataFrame, cells: DataFrame, similarity: float) -> DataFrame:
    """All pairs of nodes that share a bucket but no group and may be similar enough.

    The nodes of each bucket are dealt into blocks, and blocks are compared with each other. A
    group that fills blocks of its own is never compared with itself.
    """
    members = _grouped(entries, roots)
    held = materialize(members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("own")), "held")
    mixed = held.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("groups"), F.sum(F.when(F.col("own") < BLOCK, F.col("own"))).alias("rest")
    )
    large = held.where(F.col("own") >= BLOCK).withColumn("home", F.col("root"))
    parts = F.ceil(F.coalesce("own", "rest") / BLOCK)
    blocks = (
        members.join(mixed.where("groups > 1"), "bucket")
        .join(large, ["bucket", "root"], "left")
        .withColumn("part", F.pmod(F.xxhash64("node"), parts))
        .join(cells, "node")
        .groupBy("bucket", "home", "part")
        .agg(F.collect_list(F.struct("node", "n", "root", "cells")).alias("members"))
        .withColumn("block", F.monotonically_increasing_id())
    )
    blocks = materialize(blocks, "blocks")
    a = blocks.select("bucket", F.col("block").alias("a"), F.col("home").alias("home_a"))
    b = blocks.select("bucket", F.col("block").alias("b"), F.col("home").alias("home_b"))
    beside = a.join(b, "bucket").where("a <= b and (home_a is null or home_b is null or home_a <> home_b)").select("a", "b")
    left = blocks.select(F.col("block").alias("a"), F.col("members").alias("left"))
    right = blocks.select(F.col("block").alias("b"), F.col("members").alias("right"))
    sides = beside.join(left, "a").join(right, "b").select("left", "right")
    return sides.mapInArrow(partial(_possible, similarity=similarity), "node long, leader long").where("node <> leader").distinct()


def components(links: DataFrame) -> DataFrame:
    """Union-find over links (a, b): each linked node with the smallest node it is joined to.

    Every round moves the links to their ends' roots, hangs each root below the smallest root
    it is linked to, and shortens all paths. Rounds end when no link joins two roots.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    parents = materialize(nodes.withColumn("root", F.col("node")), "parents")
    while not links.isEmpty():
        below = links.groupBy(F.greatest("a", "b").alias("root")).agg(F.min(F.least("a", "b")).alias("up"))
        parents = parents.join(below, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
        parents = materialize(parents, "parents")
        while True:  # a root may itself have been hung below another one
            above = parents.where("node <> root").select(F.col("node").alias("root"), F.col("root").alias("up"))
            step = parents.join(above, "root", "left")
            if step.where("up is not null").isEmpty():
                break
            parents = materialize(step.select("node", F.coalesce("up", "root").alias("root")), "parents")
        a = parents.select(F.col("node").alias("a"), F.col("root").alias("x"))
        b = parents.select(F.col("node").alias("b"), F.col("root").alias("y"))
        moved = links.join(a, "a").join(b, "b").where("x <> y")
        links = materialize(moved.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    return parents


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    bands: int = 32,
    rows: int = 5,
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row for each row of ``documents``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id of its group, its own if it is alone) and ``kept`` (true
    for the row whose id names the group). A text with fewer words has its whole sequence as
    its only shingle. Null and empty texts are linked with nothing. Rows without an id are in
    a group only through their text; alone, they have a null ``component_id`` and are kept.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = materialize(
        in_small_batches(texts).mapInArrow(
            partial(_signed, words=words, bands=bands, rows=rows),
            f"id {id_type}, n_shingles long, node long, bands array<long>",
        ),
        "signatures",
    )
    sets = signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    entries = sets.select("node", "n", F.explode("bands").alias("bucket"))
    full = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    entries = materialize(entries.join(full, "bucket"), "buckets")
    weights = entries.groupBy("node").agg(F.sum(F.log("size")).alias("weight"))
    waiting = entries.drop("size").join(weights, "node")

    asked = entries.select("node").distinct().join(sets.select("node", "id"), "node")
    named = texts.join(asked.withColumnRenamed("id", "asked"), F.col("id").eqNullSafe(F.col("asked")))
    shingles = materialize(
        named.select("node", "text").mapInArrow(partial(_shingled, words=words), "node long, shingles array<long>, cells binary"),
        "shingles",
    )
    cells = shingles.select("node", "cells").dropDuplicates(["node"])
    shingles = shingles.drop("cells")
    theirs = shingles.select(F.col("node").alias("leader"), F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("shingles", "others"))
    alike = common >= F.lit(similarity - 1e-12) * (F.size("shingles") + F.size("others") - common)

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(theirs, "leader").join(shingles, "node")
        return materialize(both.where(alike).select("node", "leader").distinct(), "confirmed")

    def joined(links: DataFrame) -> DataFrame:
        return components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))

    leaders = waiting.groupBy("bucket").agg(F.max(F.struct("weight", "node", "n")).alias("top"))
    led = waiting.join(leaders, "bucket").select("node", "n", F.col("top.node").alias("leader"), F.col("top.n").alias("leader_n"))
    close = F.least("n", "leader_n") >= F.lit(similarity - 1e-12) * F.greatest("n", "leader_n")
    met = led.where(close & (F.col("node") != F.col("leader"))).select("node", "leader").distinct()
    roots = joined(confirmed(met))

    before, draw = full.select("bucket", F.col("size").alias("before")), 0
    while True:
        draw += 1
        members = _grouped(entries, roots)
        drawn = F.struct(F.xxhash64("node", "bucket", F.lit(draw)), "node", "n")
        held = members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("own"), F.max(drawn).alias("top"))
        largest = held.groupBy("bucket").agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("own", "root", "top")).alias("largest"))
        merging = largest.join(before, "bucket").where("groups > 1 and groups < before")
        merging = materialize(
            merging.select("bucket", "groups", *[F.col(f"largest.{c}").alias(a) for c, a in (("root", "home"), ("top.node", "leader"), ("top.n", "leader_n"))]),
            "merging",
        )
        met = members.join(merging, "bucket").where(close & (F.col("root") != F.col("home"))).select("node", "leader").distinct()
        found = confirmed(met)
        if found.isEmpty():
            break
        roots = joined(found.union(roots.where("node <> root").select("node", "root")))
        before = merging.select("bucket", F.col("groups").alias("before"))

    found = confirmed(materialize(_across_groups(entries, roots, cells, similarity), "across"))
    if not found.isEmpty():
        roots = joined(found.union(roots.where("node <> root").select("node", "root")))

    groups = sets.select("node", "id")
    groups = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = groups.join(smallest, "root").select("node", "component_id")
    out = signed.select("id", "n_shingles", "node").join(groups, "node", "left")
    component = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
