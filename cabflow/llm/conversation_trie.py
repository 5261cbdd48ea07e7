"""Prefix trie of conversations, found by peeling turns off their ends.

A node is a distinct sequence of first turns; conversations that begin with it are its
members. Peeling starts at the greatest depth: conversations that end there are merged with
the nodes that survived from below, every node is counted, then loses its last turn, and nodes
that have become equal are merged. Each node is thus found and summed up in the same pass.

Sequences of turns are told apart by a fingerprint: the exclusive or of one 128-bit hash per
position and turn, so taking a turn off the end is taking its hash out again. Texts never
leave the first step.

Subtrees with a bounded number of turns are peeled inside tasks, many at a time. Prefixes that
more turns hang from, such as an opening that a third of all conversations share, are peeled
by Spark, one depth at a time, with partial aggregation before each shuffle.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.common import stored, text_or_empty
from cabflow.operators.joins import broadcast_if_small

# A prefix with more turns below it is peeled by Spark instead of in a task.
MAX_SUBTREE_TURNS = 200_000
# Conversation ids whose digits are joined to one text on the way to a node's hash.
IDS_IN_TEXT = 4096

NO_ENDS = hashlib.sha256(b"").hexdigest()

ENDS_DDL = "a long, b long, conv_id long, depth long, n_convs long, ends_sha256 string"
NODES_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, parent_a long, parent_b long"
)
NODE_COLUMNS = [
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
]


def prefix_table(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth`` in the conversation and fingerprints (a, b) of the turns up to it.

    ``last_a``, ``last_b`` are the turn's own part of them, ``bytes`` its text's size and
    ``ends`` marks a conversation's last turn.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.substring(digest, 1, 32)).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    rows = rows.select(
        "conv_id", "turn", "digest", "bytes",
        F.row_number().over(order).cast("long").alias("depth"),
        F.lead(F.lit(1)).over(order).isNull().alias("ends"),
    )
    rows = rows.withColumns({"last_a": F.xxhash64("depth", "digest"), "last_b": F.xxhash64("digest", "depth")})
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "conv_id", "depth", "ends", "bytes", "last_a", "last_b",
        F.bit_xor("last_a").over(so_far).alias("a"), F.bit_xor("last_b").over(so_far).alias("b"),
    )


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node at which conversations end, from its sorted runs of joined ids."""
    node, digest, least, count = None, None, None, 0
    done: list[tuple] = []

    def finish():
        if node is not None:
            done.append((*node[:2], least, node[2], count, digest.hexdigest()))

    schema = pa.schema(
        [("a", pa.int64()), ("b", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()),
         ("n_convs", pa.int64()), ("ends_sha256", pa.string())]
    )
    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in ("a", "b", "depth", "least", "ids", "n")]
        for a, b, depth, first, ids, n in zip(*columns, strict=True):
            if node != (a, b, depth):
                finish()
                node, digest, least, count = (a, b, depth), hashlib.sha256(), first, 0
            else:
                digest.update(b",")
            digest.update(ids.encode())
            count += n
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*done), schema)], schema=schema)
            done = []
    finish()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*done), schema)], schema=schema)


def ended_conversations(last_turns: DataFrame) -> DataFrame:
    """Per node (a, b, depth) at which conversations end: smallest id, count and hash of the ids.

    The hash runs over the ids in numeric order, however many there are: runs of ids are
    joined to texts first, and the texts are hashed as a stream.
    """
    run = F.floor(F.col("conv_id") / IDS_IN_TEXT)
    runs = last_turns.groupBy("a", "b", "depth", run.alias("run")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    runs = runs.select(
        "a", "b", "depth", "run", F.col("ids")[0].alias("least"), F.size("ids").cast("long").alias("n"),
        F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"),
    )
    return runs.repartition("a", "b").sortWithinPartitions("a", "b", "depth", "run").mapInArrow(_hash_ends, ENDS_DDL)


def peel(sequences: list[list[tuple]], top: int) -> Iterator[tuple]:
    """Nodes of depth ``top`` and deeper of some distinct sequences.

    A sequence is a list of its turns from ``top`` on, (last_a, last_b, bytes), with a final
    entry (a, b, conv_id, n_convs, ends_sha256) for the conversations that end there.
    """
    ended = defaultdict(list)
    for turns in sequences:
        ended[top + len(turns) - 2].append(turns)
    nodes: dict[tuple, list] = {}
    children: dict[tuple, list] = {}
    for depth in range(max(ended, default=top - 1), top - 1, -1):
        for turns in ended[depth]:
            a, b, conv_id, count, ends = turns.pop()
            node = nodes.setdefault((a, b), [conv_id, 0, 0, 0, 0, NO_ENDS, turns])
            node[0] = min(node[0], conv_id)
            node[1] += count
            node[5] = ends
        above: dict[tuple, list] = {}
        above_children = defaultdict(list)
        for key, node in nodes.items():
            conv_id, count, n_children, leaves, saved, ends, turns = node
            for child in children.get(key, ()):
                yield child[:2] + (conv_id,) + child[3:]
            last_a, last_b, n_bytes = turns[depth - top]
            leaves = leaves or 1
            saved += (count - 1) * n_bytes
            parent = (key[0] ^ last_a, key[1] ^ last_b)
            above_children[parent].append((conv_id, depth, None, count, n_children, leaves, saved, ends, None, None))
            merged = above.setdefault(parent, [conv_id, 0, 0, 0, 0, NO_ENDS, turns])
            merged[0] = min(merged[0], conv_id)
            merged[1] += count
            merged[2] += 1
            merged[3] += leaves
            merged[4] += saved
        nodes, children = above, above_children
    for key, found in children.items():
        for child in found:
            yield child[:8] + key


def _peel_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel the subtrees of a partition, whose rows come sorted by subtree, conversation and depth."""
    names = ("top_a", "top_b", "conv_id", "depth", "last_a", "last_b", "bytes", "a", "b", "n_convs", "ends_sha256")
    schema = pa.schema(
        [(part.split()[0], pa.string() if part.endswith("string") else pa.int64()) for part in NODES_DDL.split(", ")]
    )
    subtree, top, sequences, turns, rows = None, 0, [], [], []

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        columns = [batch.column(name).to_pylist() for name in names]
        for top_a, top_b, conv_id, depth, last_a, last_b, n_bytes, a, b, count, ends in zip(*columns, strict=True):
            if subtree != (top_a, top_b):
                rows.extend(peel(sequences, top))
                subtree, top, sequences = (top_a, top_b), depth, []
                if len(rows) > 50_000:
                    yield table(rows)
                    rows = []
            turns.append((last_a, last_b, n_bytes))
            if count is not None:
                turns.append((a, b, conv_id, count, ends))
                sequences.append(turns)
                turns = []
    rows.extend(peel(sequences, top))
    if rows:
        yield table(rows)


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, max_subtree_turns: int = MAX_SUBTREE_TURNS
) -> DataFrame:
    """Nodes of the prefix trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first; turns with the same number by a hash of their
    content, so reruns agree. A NULL role or text is empty; rows without a conversation are
    left out; other columns are ignored. ``conversations`` may list all ids (conv_id), so that
    conversations without turns count as members of the root. Without any conversation there
    are no nodes. A conversation's turns (about 100 bytes each, whatever their text) are held
    in one task.

    Returns per node: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (NULL for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below it or itself),
    ``saved_tokens`` (bytes of turns that members below it share and need not store again) and
    ``ends_sha256`` (hash of the ids of the members that end there, joined by commas).
    """
    prefixes = stored(prefix_table(turns), "trie-prefixes")
    last = prefixes.where("ends").select("a", "b", "depth", "conv_id")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = ids.join(last.select("conv_id").hint("merge"), "conv_id", "left_anti")
        last = last.unionByName(silent.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
                                              F.lit(0).cast("long").alias("depth"), "conv_id"))
    ends = stored(ended_conversations(last), "trie-ends")

    # Of equal conversations one goes on, for all of them.
    standing = ends.where("depth > 0").select(
        "conv_id", F.col("depth").alias("n_turns"), "n_convs", "ends_sha256"
    ).hint("merge")
    rows = stored(prefixes.join(standing, "conv_id"), "trie-sequences")
    busy = (
        rows.groupBy("a", "b", "depth")
        .agg(F.sum("n_turns").alias("below"), F.min("conv_id").alias("first"), F.max("conv_id").alias("other"),
             F.min("last_a").alias("last_a"), F.min("last_b").alias("last_b"), F.min("bytes").alias("bytes"))
        .where((F.col("below") > max_subtree_turns) & (F.col("first") != F.col("other")))
    )
    busy = stored(busy.select("a", "b", "depth", "last_a", "last_b", "bytes"), "trie-busy")
    deepest = busy.agg(F.max("depth")).first()[0] or 0

    if deepest:
        marks = broadcast_if_small(busy.select("a", "b", "depth", F.lit(True).alias("busy")))
        rows = rows.join(marks, ["a", "b", "depth"], "left")
    else:
        rows = rows.withColumn("busy", F.lit(None).cast("boolean"))
    whole = Window.partitionBy("conv_id")
    rows = rows.withColumn("top", F.coalesce(F.max(F.when(F.col("busy"), F.col("depth"))).over(whole), F.lit(0)) + 1)
    at_top = F.col("depth") == F.col("top")
    rows = rows.withColumns(
        {"top_a": F.max(F.when(at_top, F.col("a"))).over(whole), "top_b": F.max(F.when(at_top, F.col("b"))).over(whole)}
    ).where("depth >= top")
    subtrees = rows.select(
        "top_a", "top_b", "conv_id", "depth", "last_a", "last_b", "bytes", "a", "b",
        F.when(F.col("ends"), F.col("n_convs")).alias("n_convs"), F.when(F.col("ends"), F.col("ends_sha256")).alias("ends_sha256"),
    )
    subtrees = subtrees.repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b", "conv_id", "depth")
    nodes = stored(subtrees.mapInArrow(_peel_subtrees, NODES_DDL), "trie-nodes")
    tops = nodes.where("parent_a is not null")

    # Prefixes with too much below them, one depth at a time; the root is always one of them.
    ended = ends.select("a", "b", "depth", "conv_id", "n_convs", "ends_sha256")
    root = ended.sparkSession.range(1).select(*[F.lit(0).cast("long").alias(n) for n in ("a", "b", "depth", "last_a", "last_b", "bytes")])
    busy = busy.unionByName(root)
    below = tops.withColumn("a", F.col("parent_a")).withColumn("b", F.col("parent_b"))
    parts = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    levels = []
    for depth in range(deepest, -1, -1):
        here = busy.where(F.col("depth") == depth).drop("depth")
        under = below.where(F.col("depth") == depth + 1).select(
            "a", "b", "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256")
        )
        stopped = ended.where(F.col("depth") == depth).select(
            "a", "b", "conv_id", "n_convs", F.lit(0).alias("n_children"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends_sha256"
        )
        merged = under.unionByName(stopped).groupBy("a", "b").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in parts[1:5]],
            F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"),
        )
        level = here.join(merged, ["a", "b"]).select(
            "a", "b", "conv_id", F.lit(depth).cast("long").alias("depth"), "n_convs", "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"), "ends_sha256",
            F.col("a").bitwiseXOR(F.col("last_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("last_b")).alias("parent_b"),
        )
        level = stored(level, "trie-level")
        levels.append(level)
        upward = level.withColumns({"a": F.col("parent_a"), "b": F.col("parent_b")})
        below = below.unionByName(upward, allowMissingColumns=True)

    crown = levels[0]
    for level in levels[1:]:
        crown = crown.unionByName(level)
    parents = crown.select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"),
        F.col("conv_id").alias("upper_conv_id"),
    )
    hanging = tops.unionByName(crown.drop("a", "b"), allowMissingColumns=True)
    hanging = hanging.join(broadcast_if_small(parents), ["parent_a", "parent_b", "depth"], "left")
    hanging = hanging.withColumn("parent_conv_id", F.col("upper_conv_id"))
    return nodes.where("parent_a is null").select(*NODE_COLUMNS).unionByName(hanging.select(*NODE_COLUMNS))
