"""A trie of the openings that conversations share.

A node stands for a sequence of first turns, and every conversation that starts
with it is a member. Shared openings show how much a model server saves by
keeping their state, and where a corpus repeats the same prompts.

The trie is built by halving its depth, as in a van Emde Boas layout. All
sequences are cut at half depth and equal upper halves get one name, the
smallest conversation that starts with them. The distinct upper halves are one
smaller trie, the lower halves under each name a forest, and both are cut again
in the same jobs. So the number of jobs grows with the logarithm of the longest
conversation. Totals of subtrees are then grafted back at the same cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

#: Conversation ids that are joined to one piece of text before a digest reads it.
IDS_AT_ONCE = 1024


def _paths(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """``conv``, ``path`` (digest and length of each turn) and ``whole`` (digest of the path) of each conversation."""

    def turn(t: F.Column) -> F.Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        named = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
        return F.struct(F.sha2(named, 256).alias("turn"), F.char_length(text).cast("long").alias("chars"))

    paths = conversations.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.coalesce(F.transform(turns_col, turn), F.array().cast("array<struct<turn:string,chars:bigint>>")).alias("path")
    )
    return paths.groupBy("conv").agg(F.min("path").alias("path")).withColumn("whole", F.sha2(F.array_join("path.turn", ""), 256))


def _cut(items: DataFrame, half: int) -> DataFrame:
    """The items of tries twice as deep as ``half``, as items of their upper tries and lower forests.

    An item is a distinct path below the node ``tops[-1]`` at depth ``start``.
    """
    own, length = F.element_at("tops", -1), F.size("path")
    upper = stored(
        items.filter(length >= half)
        .groupBy("start", "tops", F.slice("path", 1, half).alias("path"))
        .agg(F.min("conv").alias("conv"), F.sum("members").alias("members"), F.min(F.when(length == half, F.col("ends"))).alias("ends")),
        "cut-prefixes",
    )
    names = upper.select("start", "tops", F.col("path.turn").alias("head"), F.col("conv").alias("name"))
    longer = items.filter(length > half).withColumn("head", F.slice("path.turn", 1, half)).join(names, ["start", "tops", "head"])
    lower = longer.select(
        (F.col("start") + half).alias("start"), F.array_append("tops", F.col("name")).alias("tops"), F.slice("path", half + 1, half).alias("path"), "conv", "members", "ends"
    )
    staying = items.filter(length < half).unionByName(upper).withColumn("tops", F.array_append("tops", own))
    return stored(staying.unionByName(lower), "trie-items")


def _graft(nodes: DataFrame, size: int, values: list[str]) -> DataFrame:
    """Sums of ``values`` over all nodes below each node that has any, by ``depth`` and ``conv``.

    At every cut the totals of the lower forests are grafted onto the node that
    they hang from. They count for all nodes between that one and the top of
    the upper trie, so they are handed down the cuts of the upper trie: to its
    lower half as they are, to its upper half summed by the node at its end.
    """
    grafted, level = None, 0
    while size > 1:
        size, level = size // 2, level + 1
        at, top = F.floor((F.col("depth") - 1) / size) * size, F.col("tops")[level]
        sums = [F.sum(v).alias(v) for v in values]
        forests = nodes.filter(at / size % 2 == 1).select(at.alias("depth"), top.alias("conv"), *values)
        if grafted is not None:
            ends = nodes.filter(F.col("depth") % (2 * size) == 0).select("depth", "conv", "tops").join(grafted, ["depth", "conv"])
            both = F.explode(F.array(F.struct("depth", "conv"), F.struct((F.col("depth") - size).alias("depth"), top.alias("conv"))))
            forests = forests.unionByName(ends.select(both.alias("node"), *values).select("node.*", *values))
        grafted = forests.groupBy("depth", "conv").agg(*sums)
    return grafted


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns_col`` is an array of structs with ``role`` and ``text``; nulls in
    them are empty. Columns: conv_id (smallest member), depth (turns from the
    root, which has none), parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes in the subtree, the node included),
    saved_tokens (over the subtree, characters of a node's last text times its
    members but one) and ends_conv_id (the smallest member without further
    turns; null if all go on).

    A null or empty array is a conversation without turns, a member of the root
    only. Rows without an id are left out; of rows that repeat an id one
    counts. Other columns are not read; an empty table gives an empty result.
    """
    whole = _paths(conversations, id_col, turns_col).groupBy("whole")
    items = stored(whole.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("members"), F.min("path").alias("path")).drop("whole"), "paths")
    first, members, longest, turnless = items.agg(
        F.min("conv"), F.sum("members"), F.max(F.size("path")), F.min(F.when(F.size("path") == 0, F.col("conv")))
    ).first()
    kind = items.schema["conv"].dataType
    size = 1 << max((longest or 0) - 1, 0).bit_length()
    nodes = items.filter(F.size("path") > 0).select(
        F.lit(0).cast("long").alias("start"), F.array(F.lit(first).cast(kind)).alias("tops"), "path", "conv", "members", F.col("conv").alias("ends")
    )
    half = size
    while half > 1:
        half //= 2
        nodes = _cut(nodes, half)
    nodes = nodes.select(
        (F.col("start") + 1).alias("depth"), "conv", F.element_at("tops", -1).alias("parent"), "tops", "members", "ends", F.col("path")[0]["chars"].alias("chars")
    )
    root = items.limit(1).select(
        F.lit(0).cast("long").alias("depth"), F.lit(first).cast(kind).alias("conv"), F.lit(None).cast(kind).alias("parent"), F.array().cast(nodes.schema["tops"].dataType).alias("tops"),
        F.lit(members).cast("long").alias("members"), F.lit(turnless).cast(kind).alias("ends"), F.lit(0).cast("long").alias("chars"),
    )
    nodes = nodes.unionByName(root)
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("conv")).agg(F.count(F.lit(1)).alias("children"))
    own = stored(
        nodes.join(children, ["depth", "conv"], "left").withColumns(
            {
                "children": F.coalesce("children", F.lit(0)).cast("long"),
                "leaves": F.col("children").isNull().cast("long"),
                "saved": (F.col("members") - 1) * F.col("chars"),
            }
        ),
        "trie-nodes",
    )
    # The root stands above the first cut: all other nodes are below it.
    deep = own.filter("depth > 0")
    below = deep.groupBy().agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select(
        F.lit(0).cast("long").alias("depth"), F.lit(first).cast(kind).alias("conv"), "leaves", "saved"
    )
    if size > 1:
        below = below.unionByName(_graft(deep, size, ["leaves", "saved"]))
    below = below.select("depth", "conv", F.col("leaves").alias("lower_leaves"), F.col("saved").alias("lower_saved"))
    return own.join(below, ["depth", "conv"], "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("members").alias("n_convs"), F.col("children").alias("n_children"),
        (F.col("leaves") + F.coalesce("lower_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("lower_saved", F.lit(0))).alias("saved_tokens"),
        F.col("ends").alias("ends_conv_id"),
    )


def _digest_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each group, which arrive one after another."""
    group, first, digest, done = None, None, None, []

    def close() -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([("ends_conv_id", pa.int64()), ("ends_sha256", pa.string())]))
            done.clear()

    for batch in batches:
        for row in batch.to_pylist():
            if row["whole"] != group:
                if digest:
                    done.append({"ends_conv_id": first, "ends_sha256": digest.hexdigest()})
                group, first, digest = row["whole"], row["first"], hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
        yield from close()
    if digest:
        done.append({"ends_conv_id": first, "ends_sha256": digest.hexdigest()})
    yield from close()


def equal_conversations(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Per distinct sequence of turns: ends_conv_id, its smallest conversation, and ends_sha256.

    The digest is over the ids of all conversations with exactly these turns,
    ascending and joined by commas; ids are whole numbers. Ids are joined to
    pieces in parallel first, so that a group of any size streams through its
    digest in few rows.
    """
    pieces = (
        _paths(conversations, id_col, turns_col)
        .groupBy("whole", F.floor(F.col("conv") / IDS_AT_ONCE).alias("piece"))
        .agg(F.sort_array(F.collect_list(F.col("conv").cast("long"))).alias("convs"))
        .select("whole", F.col("convs")[0].alias("first"), F.array_join(F.col("convs").cast("array<string>"), ",").alias("ids"))
    )
    return pieces.repartition("whole").sortWithinPartitions("whole", "first").mapInArrow(_digest_groups, "ends_conv_id long, ends_sha256 string")
