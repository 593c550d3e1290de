"""The tree of shared conversation openings, to store or compute every common prefix once.

Conversations are compared in blocks of several turns. A block's key is a digest of all
turns up to its end, so equal keys mean equal openings, and one row for each different
block stands for all conversations that share it. Where a block has no siblings, its
conversations go through all of its turns together, and each turn is a node as it stands.
Only where siblings diverge are the turns inside the blocks compared one by one.

What a subtree holds is summed from its conversations: each keeps the part of its path
that no smaller conversation has, and adds the rest to what the nodes above save.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.session import ship_package
from newsgrain.sources.tables import load, new_run_folder

BLOCK = 4
# At most this many nodes can each have more than one in HOT of all nodes as children.
HOT = 1000

_BLOCKS = (
    "conv_id long, before binary, after binary, depth int, last boolean,"
    " path array<struct<node: binary, size: long, upto: long>>"
)


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """Every conversation as rows of up to `block` turns, stored and read back.

    turns: (conv_id, turn, role, text); other columns are ignored. Turns go by number,
    a null one first; turns of one number go in a fixed order that depends on what they
    say. Repeated rows are turns of their own. A null role or text is empty. Rows
    without conv_id are left out. conversations: a table whose conv_id column names
    further conversations, such as those without turns.

    Columns: before and after (keys of the path up to the block and to its end), depth
    of the first node, last (whether the conversation ends here) and path, which gives
    for each turn its node, its text's size in UTF-8 bytes and the size of all texts up
    to it. The first row of a conversation begins with the root, which has no text.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", "turn", said.alias("said"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        named = conversations.select("conv_id").distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    ordered = (
        rows.where("conv_id IS NOT NULL").repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("said").isNotNull(), F.col("turn").asc_nulls_first(), "said")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, before, depth, path = None, b"", 0, []
        for batch in batches:
            done = []
            for conv_id, said, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "size")), strict=True):
                if conv_id != current:
                    if path:
                        done.append((current, before, path[-1][0], depth, True, path))
                    current, before, depth, path = conv_id, b"", 0, [(b"root", 0, 0)]
                if said is None:
                    continue
                node, _, upto = path[-1]
                if len(path) == block:
                    done.append((current, before, node, depth, False, path))
                    before, depth, path = node, depth + block, []
                path.append((hashlib.blake2b(node + said, digest_size=16).digest(), size, upto + size))
            yield from table(done)
        if path:
            yield from table([(current, before, path[-1][0], depth, True, path)])

    def table(done: list[tuple]) -> list[pa.RecordBatch]:
        step = pa.struct([("node", pa.binary()), ("size", pa.int64()), ("upto", pa.int64())])
        types = [pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.bool_(), pa.list_(step)]
        names = ["conv_id", "before", "after", "depth", "last", "path"]
        paths = [[dict(zip(("node", "size", "upto"), s, strict=True)) for s in row[-1]] for row in done]
        columns = [*zip(*(row[:-1] for row in done), strict=True), paths]
        return [pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)] if done else []

    folder = new_run_folder(spark, "conversation-blocks")
    ordered.select("conv_id", "said", "size").mapInArrow(run, _BLOCKS).write.parquet(folder)
    return spark.read.parquet(folder)


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """One row for each turn of blocks that stand for n_convs conversations."""
    steps = blocks.select("*", F.posexplode("path").alias("step", "turn"))
    return steps.select(
        "turn.*",
        F.when(F.col("step") == 0, F.col("before")).otherwise(F.get("path", F.col("step") - 1)["node"]).alias("parent"),
        (F.col("depth") + F.col("step")).alias("depth"),
        "conv_id", "n_convs",
        F.when(F.col("step") == F.size("path") - 1, F.col("n_ends")).otherwise(0).alias("n_ends"),
    )


def tree_nodes(blocks: DataFrame) -> DataFrame:
    """(node, size, upto, parent, depth, conv_id, n_convs, n_ends): each different opening once.

    conv_id is the smallest member; n_ends counts the members that end here.
    """
    groups = blocks.groupBy("after").agg(
        F.first("before").alias("before"), F.first("depth").alias("depth"), F.first("path").alias("path"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"),
    )
    folder = new_run_folder(blocks.sparkSession, "block-groups")
    groups.write.parquet(folder)
    groups = blocks.sparkSession.read.parquet(folder)
    alone = (
        groups.groupBy("before").agg(F.count(F.lit(1)).alias("siblings"), F.first(F.struct(*groups.columns)).alias("only"))
        .where("siblings = 1").select("only.*")
    )
    diverging = groups.join(alone.select("after"), "after", "left_anti")
    compared = _turn_nodes(diverging).groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("size", "upto", "parent", "depth")),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"),
    )
    return _turn_nodes(alone).unionByName(compared)


def prefix_tree(blocks: DataFrame) -> DataFrame:
    """One row for each different opening of the conversations, from the root (depth 0) on.

    blocks: what `conversation_blocks` returns. Columns: node, parent (keys), depth,
    conv_id (smallest member), parent_conv_id (the parent's), n_convs (members, that is
    conversations that start with this opening), n_children, n_leaves (nodes without
    children in the subtree), saved_tokens (bytes of text that the subtree's
    conversations share and need not repeat). Without conversations there is no root.
    """
    spark = blocks.sparkSession
    folder = new_run_folder(spark, "conversation-tree")
    tree_nodes(blocks).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # A conversation's own nodes run from where it leaves all smaller ones to its end.
    own = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_from"), F.min_by(F.col("upto") - F.col("size"), "depth").alias("shared"),
        F.max_by((F.col("n_convs") == F.col("n_ends")).cast("long"), "depth").alias("leaf"),
    )
    whole = blocks.where("last").select("conv_id", F.get("path", F.size("path") - 1)["upto"].alias("upto"))
    ends = whole.join(own, "conv_id", "left").select(
        "conv_id", "own_from", F.coalesce("shared", "upto").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    follows = blocks.select("conv_id", "depth", "path").join(ends, "conv_id").where("own_from IS NULL OR depth < own_from")
    above = (
        follows.select("*", F.posexplode("path").alias("step", "turn"))
        .where("own_from IS NULL OR depth + step < own_from")
        .select("turn.node", F.col("leaf").alias("n_leaves"),
                (F.col("shared") - F.col("turn.upto") + F.col("turn.size")).alias("saved_tokens"))
    )
    owned = nodes.join(own.select("conv_id", "own_from", "leaf"), "conv_id").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.col("leaf").alias("n_leaves"),
        (F.col("depth") == F.col("own_from")).alias("branches"),
    )
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), F.lit(1).alias("n_children"))
    facts = owned.unionByName(above, True).unionByName(children, True).groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("parent", "depth", "conv_id", "n_convs", "branches")),
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")),
    )
    facts.write.parquet(f"{folder}/facts")
    return _with_parents(spark.read.parquet(f"{folder}/facts"))


def _with_parents(facts: DataFrame) -> DataFrame:
    """Add parent_conv_id. Only a conversation's first own node has a parent of another one.

    The few parents with very many children are broadcast, so no task gets them all.
    """
    parents = facts.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowd = facts.count() // HOT
    hot = F.broadcast(parents.where(F.col("n_children") > crowd).drop("n_children"))
    usual = parents.where(F.col("n_children") <= crowd).drop("n_children")
    inner = facts.where("depth = 0 OR NOT branches").withColumn("parent_conv_id", F.expr("IF(depth = 0, NULL, conv_id)"))
    looked = facts.where("depth > 0 AND branches").join(hot, "parent", "left")
    found = looked.where("parent_conv_id IS NOT NULL")
    others = looked.where("parent_conv_id IS NULL").drop("parent_conv_id").join(usual, "parent")
    tree = inner.unionByName(found).unionByName(others)
    return tree.withColumn("parent", F.expr("IF(depth = 0, NULL, parent)")).select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )


def ending_digests(blocks: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the conversations that end at each node, in order.

    The numbers run through the digest one by one, so a node where very many
    conversations end takes time but no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if node == current:
                    digest.update(b",%d" % conv_id)
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256(b"%d" % conv_id)
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
        if digest:
            yield pa.record_batch([pa.array([current]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ends = blocks.where("last").select(F.col("after").alias("node"), "conv_id")
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree with a digest of the conversations that end at each node."""
    blocks = conversation_blocks(turns, conversations)
    tree = prefix_tree(blocks).join(ending_digests(blocks), "node", "left")
    return tree.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def conversation_tree(spark, data_dir: str) -> DataFrame:
    """The prefix tree of the conversations table."""
    return tree_report(load(spark, data_dir, "conversations"))
