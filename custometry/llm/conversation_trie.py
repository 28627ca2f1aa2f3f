"""The prefix trie of conversations: what they share turn by turn, found block by block."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custometry.session import reliable_checkpoint

#: Ids that one piece of a list of conversations holds while its digest is computed.
IDS_PER_PIECE = 50_000


def _number_turns(turns: DataFrame, block: int) -> DataFrame:
    """Each turn's depth and length, and 128-bit digests of the turns up to it.

    ``path`` covers all turns up to this one, ``before`` those before it and ``start``
    those before its block of ``block`` turns. Digests combine hashes that include the
    depth, so they can be added up in passing; texts go no further than this step.
    """
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("depth", F.row_number().over(order)).withColumn("chars", F.length("text").cast("long"))
    turns = turns.withColumn("path", F.struct(
        F.bit_xor(F.xxhash64("depth", "role", "text")).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.bit_xor(F.xxhash64(F.lit("second"), "depth", "role", "text"))
        .over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("b")))
    return turns.select(
        "conv", "depth", "chars", "path", F.coalesce(F.lag("path").over(order), _root()).alias("before"),
        F.coalesce(F.last(F.when(F.col("depth") % block == 0, F.col("path")), ignorenulls=True).over(so_far), _root()).alias("start"),
        F.lead("depth").over(order).isNull().alias("is_last"))


def _digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each path.

    Ids are sorted across tasks and joined to pieces there, so even a path where
    most conversations end reaches its last task as a few long strings, one by one.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["conv"].to_pylist())
            out = []
            for path, group in groupby(rows, key=lambda row: row[:2]):
                ids = [row[2] for row in group]
                out += [(*path, ids[i], ",".join(map(str, ids[i:i + IDS_PER_PIECE]))) for i in range(0, len(ids), IDS_PER_PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*out), (pa.int64(), pa.int64(), batch.schema.field("conv").type, pa.string()))], ["a", "b", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(path: tuple, digest: "hashlib._Hash") -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": [path[0]], "b": [path[1]], "ends_sha256": [digest.hexdigest()]})

        last, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["ids"]):
                if (a, b) == last:
                    digest.update(b",")
                else:
                    if last:
                        done.append(closed(last, digest))
                    last, digest = (a, b), hashlib.sha256()
                digest.update(ids.as_py().encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if last:
            yield closed(last, digest)

    kind = ends.schema["conv"].dataType.simpleString()
    ends = ends.select("path.a", "path.b", "conv").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
    return (ends.mapInArrow(pieces, f"a long, b long, first {kind}, ids string")
            .repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digests, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("path"), "ends_sha256"))


def _name_parents(nodes: DataFrame, total: int) -> DataFrame:
    """Add the parent's conversation to each node.

    Parents of more than a thousandth of all nodes, fewer than a thousand, go to
    every task, so that no task gets all children of one of them.
    """
    parents = nodes.where("n_children > 0").select(F.col("path").alias("before"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.broadcast(parents.where(F.col("n_children") * 1000 > total).drop("n_children"))
    others = parents.where(F.col("n_children") * 1000 <= total).drop("n_children")
    return nodes.join(busy, "before").unionByName(nodes.join(busy, "before", "left_anti").join(others, "before", "left"),
                                                  allowMissingColumns=True)


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text", block: int = 4) -> DataFrame:
    """Every distinct opening of the conversations, as the nodes of a tree.

    The node at depth d stands for a distinct sequence of d first turns (role and
    text); its members are the conversations that start with it. Conversations are
    grouped by blocks of ``block`` turns first. One of each group stands for the
    others, and single turns are compared only where several groups go on from the
    same place.

    Turns are ordered by their number, null first, then by role and text. A null
    role or text counts as empty, and repeated rows are repeated turns. Turns
    without a conversation are left out. ``conversations`` may name further ones
    that have no turns; they belong to the root only.

    Returns per node: conv_id (its smallest member), depth, parent_conv_id (null at
    the root), n_convs (members), n_children, n_leaves (childless nodes in its
    subtree, itself included), saved_tokens (characters of shared turns that need
    not be read again: in its subtree, the last turn's length times the members but
    one) and ends_sha256 (digest of the ids of the members with no further turn).
    Without conversations there are no nodes.
    """
    named = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                         F.coalesce(text_col, F.lit("")).alias("text")).where("conv IS NOT NULL")
    steps = reliable_checkpoint(_number_turns(named, block))
    ids = steps.where("is_last").select("conv")
    if conversations is not None:
        ids = ids.unionAll(conversations.select(F.col(conv_col).alias("conv")).where("conv IS NOT NULL")).distinct()
    silent = ids.join(steps.where("is_last").select("conv"), "conv", "left_anti")

    # Groups of conversations that agree up to the end of a block or of their turns.
    groups = reliable_checkpoint(
        steps.where((F.col("depth") % block == 0) | F.col("is_last")).groupBy("start", "path", "depth")
        .agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")))
    alone = (groups.groupBy("start").agg(F.count(F.lit(1)).alias("siblings"), F.min("path").alias("path"))
             .where("siblings = 1").select("path", F.lit(True).alias("alone")))
    chosen = groups.join(alone, "path", "left").select(
        "conv", _block_of(F.col("depth"), block).alias("block"), "n_convs", F.coalesce("alone", F.lit(False)).alias("alone"))
    inner = reliable_checkpoint(steps.withColumn("block", _block_of(F.col("depth"), block)).join(chosen, ["conv", "block"])
                                .select("path", "before", "depth", "chars", "conv", "n_convs", "alone"))
    keys = ["path", "before", "depth", "chars"]
    nodes = inner.where("alone").drop("alone").unionByName(
        inner.where("NOT alone").groupBy(*keys).agg(F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs")))
    root = ids.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _root().alias("path"), F.lit(None).cast(nodes.schema["before"].dataType).alias("before"), F.lit(0).alias("depth"),
        F.lit(0).cast("long").alias("chars"), "conv", "n_convs")
    children = nodes.groupBy(F.col("before").alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = reliable_checkpoint(
        nodes.unionByName(root).join(children, "path", "left")
        .select("path", "before", F.col("conv").alias("conv_id"), "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))

    # Each node counts for its smallest member; a subtree is what its members own from its depth on.
    owned = nodes.where("depth > 0").select(F.col("conv_id").alias("conv"), "depth", "saved", (F.col("n_children") == 0).cast("long").alias("leaf"))
    rest = Window.partitionBy("conv").orderBy(F.desc("depth"))
    below = (steps.join(owned.select("conv").distinct(), "conv", "left_semi").join(owned, ["conv", "depth"], "left")
             .select("path", F.sum("saved").over(rest).alias("saved_tokens"), F.sum("leaf").over(rest).alias("n_leaves"))
             .groupBy("path").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves")))
    below = below.unionByName(owned.agg(F.sum("saved").alias("saved_tokens"), F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"))
                              .withColumn("path", _root()))
    ends = _digest_ids(steps.where("is_last").select("path", "conv").unionByName(silent.select(_root().alias("path"), "conv")))
    return (_name_parents(nodes, nodes.count()).join(below, "path", "left").join(ends, "path", "left")
            .select(F.col("conv_id").alias(conv_col), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
                    F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _root() -> Column:
    """The path of no turns."""
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _block_of(depth: Column, block: int) -> Column:
    """Number of the block that holds the turn at ``depth``."""
    return F.floor((depth - 1) / block)
