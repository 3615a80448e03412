"""Which conversations begin with the same turns, as a tree of shared prefixes.

A node stands for a sequence of turns; all conversations that begin with it are
its members. Conversations are cut into blocks of a fixed number of turns, and each
distinct block after a prefix becomes one row that knows how many conversations
share it, so copies cost nothing further on. Where only one block follows a prefix, all nodes in it
have its members. Only where blocks part are they taken apart, turn by turn, to
find where exactly.

What a node's subtree holds needs no walk through the tree. Each node belongs
to its smallest member, and every member of a node brings along what belongs to it:
sums over members are sums over subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import saved

BLOCK_TURNS = 4
# Ids hashed at a time for the digest of a node's conversations.
DIGEST_IDS = 4096


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """(conv, turns) for each block; a turn has its depth, its node, the node before and its length.

    Nodes are named by 128 bits: the combined hashes of all turns so far, each hashed with its depth.
    """
    order = Window.partitionBy("conv").orderBy("kind", F.asc_nulls_first("turn"), "digest")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        turns.withColumn("depth", F.row_number().over(order) - 1)
        .withColumn("own_a", F.xxhash64("depth", "digest"))
        .withColumn("own_b", F.xxhash64("digest", "depth"))
        .withColumn("a", F.bit_xor("own_a").over(so_far))
        .withColumn("b", F.bit_xor("own_b").over(so_far))
    )
    before = F.struct(
        F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b")
    )
    turn = F.struct("depth", F.struct("a", "b").alias("node"), before.alias("parent"), "chars")
    return placed.groupBy("conv", F.floor(F.col("depth") / block_turns).alias("block")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )


def _by_node(blocks: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Sums over the members of every node, from (turns, conv, and what the sums need) of all blocks."""
    totals = {name: F.sum(name).alias(name) for name in sums}
    distinct = saved(
        blocks.groupBy("turns").agg(F.min("conv").alias("conv"), *(v.alias(k) for k, v in sums.items()))
        .withColumn("parent", F.col("turns")[0]["parent"])
        .withColumn("last", F.element_at("turns", -1)["node"]),
        "turn-blocks",
    )
    only = (
        distinct.groupBy("parent")
        .agg(F.count("*").alias("blocks"), F.min("last").alias("last"))
        .where("blocks = 1")
        .select("last", F.lit(True).alias("alone"))
    )
    marked = distinct.join(only, "last", "left")
    turns = marked.select("alone", "conv", *sums, F.explode("turns").alias("turn")).select(
        "alone", "turn.*", "conv", *sums
    )
    parting = (
        turns.where("alone is null")
        .groupBy("node", "parent", "depth", "chars")
        .agg(F.min("conv").alias("conv"), *totals.values())
    )
    return turns.where("alone").select(parting.columns).unionByName(parting)


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and (node, ``id_col``) with the node where each conversation ends.

    A node has its name ``node``, its smallest member ``id_col``, ``depth``,
    ``parent_id`` (smallest member of its parent; null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included) and ``saved_chars``: the characters in the last turns of its subtree's nodes
    that needn't be stored or read again for further members.

    Turns are ordered by ``turn_col``, null first; those with equal numbers in an order
    that depends on their content alone. Repeated rows are turns of their own. A null
    role or text counts as empty. Rows without an id are left out. ``conversations`` (with
    ``id_col``) can name further conversations, which have no turns and end at the root.
    """
    text, role = (F.coalesce(F.col(name), F.lit("")) for name in (text_col, role_col))
    content = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    real = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"),
        F.lit(1).alias("kind"),
        F.col(turn_col).alias("turn"),
        F.unhex(F.md5(content)).alias("digest"),
        F.char_length(text).cast("long").alias("chars"),
    )
    ids = real.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv")))
    # The root is a turn without content that every conversation begins with.
    root = ids.distinct().select(
        "conv",
        F.lit(0).alias("kind"),
        F.lit(None).cast(turns.schema[turn_col].dataType).alias("turn"),
        F.lit(b"").alias("digest"),
        F.lit(0).cast("long").alias("chars"),
    )
    blocks = saved(_blocks(real.unionByName(root), block_turns), "conversation-blocks")
    nodes = saved(_by_node(blocks, {"n_convs": F.count("*")}), "prefix-nodes")

    # Nodes of one smallest member follow each other, from where it leaves the path of a smaller one.
    path = Window.partitionBy("conv").orderBy("depth")
    own = (F.col("n_convs") - 1) * F.col("chars")
    nodes = saved(
        nodes.withColumn("above", F.coalesce(F.sum(own).over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("first", F.row_number().over(path) == 1)
        .withColumn("goes_on", F.lead("conv").over(path).isNotNull()),
        "prefix-paths",
    )
    branches = nodes.where("first and depth > 0").groupBy("parent").agg(F.count("*").alias("branches"))
    counted = saved(
        nodes.join(branches.withColumnRenamed("parent", "node"), "node", "left").withColumn(
            "n_children", F.coalesce("branches", F.lit(0)) + F.col("goes_on").cast("long")
        ),
        "prefix-children",
    )
    brought = counted.groupBy("conv").agg(
        F.sum(own).alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")
    )
    sums = {"saved": F.sum("saved"), "leaves": F.sum("leaves")}
    subtrees = _by_node(blocks.join(brought, "conv"), sums).select("node", *sums)
    parents = counted.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    heads = counted.where("first and depth > 0").select("node", "parent").join(parents, "parent")
    parent = F.coalesce("parent_conv", F.when(~F.col("first"), F.col("conv")))
    tree = (
        counted.join(subtrees, "node")
        .join(heads.select("node", "parent_conv"), "node", "left")
        .select(
            "node",
            F.col("conv").alias(id_col),
            "depth",
            parent.alias("parent_id"),
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            (F.col("saved") - F.col("above")).alias("saved_chars"),
        )
    )
    last = F.element_at("turns", -1)
    ends = blocks.groupBy("conv").agg(F.max(F.struct(last["depth"].alias("depth"), last["node"].alias("node"))).alias("last"))
    return tree, ends.select("last.node", F.col("conv").alias(id_col))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node."""
    current, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": [current[0]], "b": [current[1]], "digest": [digest.hexdigest()]})

    for batch in batches:
        done = []
        for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == current:
                digest.update(b"," + ids.encode())
                continue
            if current:
                done.append((*current, digest.hexdigest()))
            current, digest = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["a", "b", "digest"])
    if current:
        yield row()


def digest_of_ends(ends: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(node, digest): SHA-256 of the ascending whole-number ids that end at each node, comma-joined.

    Ids are joined in pieces of at most ``DIGEST_IDS`` different ones, which
    stream through a task in order: however many end at a node, none holds them all.
    """
    pieces = ends.groupBy("node", F.floor(F.col(id_col) / DIGEST_IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list(id_col)), ",").alias("ids")
    )
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.a", "node.b", "ids")
    digests = ordered.mapInArrow(_digests, "a long, b long, digest string")
    return digests.select(F.struct("a", "b").alias("node"), "digest")
