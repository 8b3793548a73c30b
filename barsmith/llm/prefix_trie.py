"""A trie of conversations: which beginnings are shared, by how many, and what sharing saves.

Identical conversations are collapsed into one weighted sequence with the list of
conversations that end there.  Sequences that are a beginning of a longer one are
dropped by an anti-join; the rest are the leaves.  The beginnings of the weighted
sequences are then added up into nodes, so the work follows the number of different
turns, not of conversations.

A beginning is named by 128 bits: the exclusive-or of two hashes of (position, turn)
over its turns.  It is built by a window over each conversation, so a long conversation
is streamed, not held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def _name(first: Column, second: Column) -> Column:
    return F.struct(first.alias("a"), second.alias("b"))


def _root() -> Column:
    """The name of the beginning without turns."""
    return _name(F.lit(0).cast("long"), F.lit(0).cast("long"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn: the beginning that ends with it, the one before, and its words."""
    of_conversation = Window.partitionBy("conv_id")
    in_order = of_conversation.orderBy(F.asc_nulls_first("turn"), "role", "text")
    up_to_here = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.select(
        "conv_id", F.row_number().over(in_order).alias("depth"), "turn", "role", "text",
        F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("said"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    hashed = placed.withColumn("a", F.xxhash64("depth", "said")).withColumn(
        "b", F.xxhash64("said", "depth"))
    return (hashed.withColumn("node", _name(F.bit_xor("a").over(up_to_here), F.bit_xor("b").over(up_to_here)))
            .withColumn("parent", F.coalesce(F.lag("node").over(in_order), _root()))
            .select("conv_id", "depth", "node", "parent", "words"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each sequence's conversation ids, in order and comma-joined.

    Ids are range-sorted and joined in pieces first, so a sequence that very many
    conversations share is spread over tasks; the digest then reads only its pieces.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(),
                            batch.column("conv_id").to_pylist(), strict=True))
            starts = [i for i in range(len(rows)) if i == 0 or rows[i][:2] != rows[i - 1][:2]]
            if not rows:
                continue
            pieces = [(*rows[i], ",".join(str(r[2]) for r in rows[i:end]))
                      for i, end in zip(starts, [*starts[1:], len(rows)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pieces, strict=True)],
                                             ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) != current:
                    if current is not None:
                        done.append((*current, running.hexdigest()))
                    current, running = (a, b), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield _digests(done)
        if current is not None:
            yield _digests([(*current, running.hexdigest())])

    pieces = (ends.select("node.a", "node.b", "conv_id").repartitionByRange("a", "b", "conv_id")
              .sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(join, "a long, b long, first long, ids string"))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digest, "a long, b long, ends_sha256 string")
            .select(_name(F.col("a"), F.col("b")).alias("node"), "ends_sha256"))


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
        ["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, from the empty one at depth 0.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number, missing
    numbers first, then by role and text; a repeated row is a repeated turn; null roles
    and texts are empty.  ``conversations`` may name further conv_ids, which have no
    turns.  Rows without a conv_id belong to no conversation and are left out; other
    columns are ignored; without conversations there are no rows.

    - conv_id: smallest conversation that begins so; depth: number of turns.
    - parent_conv_id: conv_id of the node one turn shorter; null at the root.
    - n_convs: conversations that begin so; n_children: different next turns.
    - n_leaves: nodes below (or this one) that nothing continues.
    - saved_tokens: words that need not be read again if every shared beginning is
      read once: (n_convs - 1) x words of the last turn, over this node and all below.
    - ends_sha256: digest of the conversations that end here.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
                         ).where("conv_id is not null")
    checkpoint_root(turns.sparkSession)
    steps = _beginnings(turns).checkpoint()
    ends = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = named.where("conv_id is not null").join(ends, "conv_id", "full").select(
            "conv_id", F.coalesce("node", _root()).alias("node"))

    # Identical conversations become one sequence, told by its smallest conversation.
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    roots = sequences.select("conv_id", F.lit(0).alias("depth"), _root().alias("node"),
                             F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
                             F.lit(0).cast("long").alias("words"))
    continued = steps.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.select("conv_id", "weight").join(leaves, "conv_id", "left")
    after = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    paths = (steps.unionByName(roots).join(weighted, "conv_id")
             .withColumn("from_here", F.sum("words").over(after)).checkpoint())
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").cast("long").alias("depth"),
        F.max("parent").alias("parent"), F.max("words").alias("words"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("from_here")).alias("read")).checkpoint()

    # saved = words read by all - words of the different nodes.  A node is counted for its
    # smallest conversation.  What a conversation counts is always the end of its path, so
    # below a node lie all counted words of the conversations through it, but for the node's
    # own conversation, of which only those from here on do.
    counted = nodes.groupBy("conv_id").agg(F.sum("words").alias("counted"))
    below = (paths.select("conv_id", "node").join(counted, "conv_id")
             .groupBy("node").agg(F.sum("counted").alias("below")))
    own = nodes.withColumn("before", F.sum("words").over(
        Window.partitionBy("conv_id").orderBy("depth")) - F.col("words"))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (own.join(below, "node").join(children, "node", "left")
            .join(_end_digests(ends), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("read") - F.col("below") + F.col("before")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
