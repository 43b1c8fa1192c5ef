"""The trie of conversations that begin alike, with totals of every subtree rolled up in bands of depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from trendlens.llm.mixing import word_count
from trendlens.llm.scratch import Scratch

#: Depths in a band. A node passes its values to at most this many nodes at a time.
HEIGHT = 8
#: Conversation ids that are joined to one text before their order is hashed.
RUN = 4096


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation, from the empty one: ``conv_id``, ``depth``, ``key`` (equal for
    equal beginnings), ``words`` (of its last turn) and ``whole`` (nothing follows)."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv_id", F.lit(1).alias("real"), "turn", *(F.xxhash64(F.lit(k), *said).alias(f"h{k}") for k in (1, 2)), word_count(said[1]).alias("words"))
    none = F.lit(0).cast("long")
    starts = conversations.union(turns.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("real"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), none.alias("h1"), none.alias("h2"), none.alias("words"))
    order = W.partitionBy("conv_id").orderBy("real", F.col("turn").asc_nulls_first(), "h1", "h2")
    rows = starts.union(rows).where("conv_id is not null").withColumn("depth", F.row_number().over(order) - 1)
    # the hashes of all turns so far, each mixed with its place, tell beginnings apart: 128 bits
    key = F.struct(*(F.bit_xor(F.xxhash64("depth", f"h{k}")).over(order.rowsBetween(W.unboundedPreceding, 0)).alias(f"k{k}") for k in (1, 2)))
    return rows.select("conv_id", "depth", key.alias("key"), "words", F.lead("real").over(order).isNull().alias("whole"))


def _sums(rows: DataFrame, to: str) -> DataFrame:
    return rows.select(F.explode(F.expr(to)).alias("key"), "saved", "leaves").groupBy("key").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))


def roll_up(rows: DataFrame, nodes: DataFrame, scratch: Scratch, height: int = HEIGHT) -> DataFrame:
    """Sums of ``saved`` and ``leaves`` over the subtree of each of ``nodes``, by ``key``.

    Within a band of ``height`` depths, each node gives its values to its ancestors there. The nodes on
    top of the bands then hold the sums of their bands and are treated as a trie of their own, a
    ``height``-th as deep, until one band is left. On the way back, each completed top is added to its
    ancestors in the band above it. So d depths take about log(d) rounds.
    """
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    values, stride, levels = nodes, 1, []
    while True:
        place = f"depth div {stride} % {height}"
        sums = scratch.save(_sums(values, f"slice(chain, -1 - {place}, 1 + {place})"), f"sums-{stride}")
        levels.append((sums, values.where(f"depth > 0 and {place} = 0").select("key", "chain")))
        stride *= height
        if stride > deepest:
            break
        tops = with_ancestors(rows.where(F.col("depth") % stride == 0), height).select("depth", "key", "chain").distinct()
        values = scratch.save(tops.join(sums, "key"), f"tops-{stride}")
    totals = levels.pop()[0]
    for number, (sums, tops) in reversed(list(enumerate(levels))):
        above = _sums(tops.join(totals, "key"), f"slice(chain, 1, {height})")
        totals = scratch.save(sums.union(above).groupBy("key").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")), f"totals-{number}")
    return totals


def with_ancestors(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Add ``chain``: the keys of the ``height`` rows before each one in its conversation, and its own."""
    return rows.withColumn("chain", F.collect_list("key").over(W.partitionBy("conv_id").orderBy("depth").rowsBetween(-height, 0)))


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each key from its runs of ids, which follow each other; only the state is kept."""
    key, state = None, None
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*(column.to_pylist() for column in batch.columns[:3])):
            if (k1, k2) == key:
                state.update(b",")
            else:
                done += [(*key, state.hexdigest())] if key else []
                key, state = (k1, k2), hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in done], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["k1", "k2", "ends"])
    if key:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, state.hexdigest())], ["k1", "k2", "ends"])


def hash_members(rows: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ``conv_id`` of each ``key``, as ``ends``, at any number of ids."""
    runs = rows.groupBy("key", F.floor(F.col("conv_id") / RUN).alias("run")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    runs = runs.select("key.k1", "key.k2", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), "run")
    hashed = runs.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "run").mapInArrow(_hash_runs, "k1 long, k2 long, ends string")
    return hashed.select(F.struct("k1", "k2").alias("key"), "ends")


def _name_parents(nodes: DataFrame, children: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``parent_conv_id``. Parents with over a thousandth of all nodes below them, so fewer than a
    thousand, are sent to the nodes; the others meet them by key."""
    names = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    crowded = scratch.save(names.join(children.where(F.col("n_children") * 1000 > nodes.count()).select(F.col("key").alias("parent")), "parent"), "crowded")
    nodes = nodes.withColumn("parent", F.get("chain", F.size("chain") - 2))
    rest = nodes.join(F.broadcast(crowded), "parent", "left_anti").join(names, "parent", "left")
    return nodes.join(F.broadcast(crowded), "parent").unionByName(rest)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = HEIGHT) -> DataFrame:
    """One node for each distinct beginning of the conversations, the empty one (the root) included.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; ``conversations`` may list further
    ``conv_id``, those without turns. Members of a node are the conversations that begin with it. Returns

    - ``conv_id`` (smallest member) and ``depth`` (turns), which name the node, ``parent_conv_id``,
      ``n_convs`` (members) and ``n_children``;
    - ``n_leaves``: nodes without children in its subtree, itself included;
    - ``saved_tokens``: words of last turns that need not be processed again if every node of the subtree
      is processed once instead of once for each member;
    - ``ends_sha256``: SHA-256 of the comma-joined ascending ids of the members that end there.

    Turns are ordered by ``turn``, null first; equal ones by a hash of what was said, so repeated rows are
    turns of their own. Null role or text counts as empty. Rows without ``conv_id`` and further columns
    are ignored; without conversations there is no node. Texts are hashed before anything is shuffled.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    turns = turns.withColumn("conv_id", F.col("conv_id").cast("long"))
    listed = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id"))
    rows = scratch.save(prefixes(turns, listed), "prefixes")
    nodes = with_ancestors(rows, height).groupBy("depth", "chain").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.count_if("whole").alias("n_ends"))
    nodes = scratch.save(nodes.select(
        F.element_at("chain", -1).alias("key"), "depth", "chain", "conv_id", "n_convs", "n_ends",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves")), "nodes")
    totals = roll_up(rows, nodes, scratch, height)
    children = scratch.save(nodes.where("depth > 0").groupBy(F.get("chain", F.size("chain") - 2).alias("key")).agg(F.count("*").alias("n_children")), "children")
    ends = hash_members(rows.where("whole").select("key", "conv_id"))
    named = _name_parents(nodes.drop("saved", "leaves"), children, scratch)
    return named.join(totals, "key").join(children, "key", "left").join(ends, "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
