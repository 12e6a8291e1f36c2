"""The prefix trie of all conversations: which openings are shared, by how many, and what that saves.

Serving and training can compute a shared opening once. The trie is built as a burst trie: all
conversations start in one container under the root; a container that grows too large is burst
into one container for each next turn. Containers small enough are dealt to tasks, where their
sorted conversations are swept once, opening and closing nodes along the way.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.storage import stored

CONTAINER_CONVERSATIONS = 4096
ID_BLOCK = 1024
_NO_ENDS = hashlib.sha256().hexdigest()

_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_TYPES = [pa.int64()] * 7 + [pa.string(), pa.binary()]
_SWEPT = ", ".join(f"{c} bigint" for c in _COLUMNS[:-1]) + ", ends_sha256 string, above binary"


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns: array<struct<id, bytes>>) per conversation, in order; none for one without turns.

    Turns go by their number (null first), then by role and id; a turn's id is a 128-bit hash of
    its role and text. The longest conversation must fit a task, at about 40 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary")))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct("turn", role.alias("role"), turn_id.alias("id"), F.octet_length(text).cast("bigint").alias("bytes")).alias("t"),
    )
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes")))
    found = rows.groupBy("conv_id").agg(ordered.alias("turns"))
    if conversations is None:
        return found
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return every.join(found, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.array().cast(found.schema["turns"].dataType)))


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """(conv_id, n, ends, turns): each different sequence once, under the smallest of its ``n`` conversations.

    ``ends`` is the SHA-256 of their ids, ascending and joined by commas. It is fed from blocks of
    at most ID_BLOCK neighbouring ids in turn, so the copies of a conversation never meet in memory.
    """
    marked = sequences.select("conv_id", F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = marked.groupBy("a", "b", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), ids.alias("ids"))

    def joined(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "conv_id", "n", "ids"))))
        found = []
        for _, same in groupby(rows, key=lambda row: row[:2]):
            _, _, conv_id, n, text = next(same)
            digest = hashlib.sha256(text.encode())
            for _, _, _, more, text in same:
                n += more
                digest.update(f",{text}".encode())
            found.append((conv_id, n, digest.hexdigest()))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["conv_id", "n", "ends"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["conv_id", "n", "ends"])

    dealt = blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block")
    return dealt.mapInArrow(joined, "conv_id bigint, n bigint, ends string").join(sequences, "conv_id")


class _Sweep:
    """The nodes of one container, from its sorted sequences."""

    def __init__(self, depth: int, parent_conv_id: int | None, above: bytes | None):
        self.depth, self.parent_conv_id, self.above = depth, parent_conv_id, above
        self.nodes, self.open, self.path = [], [], []

    def add(self, conv_id: int, n: int, ends: str, ids: list[bytes], sizes: list[int]) -> None:
        shared = self.depth
        if self.open:
            longest = min(len(ids), len(self.path))
            while shared < longest and ids[shared] == self.path[shared]:
                shared += 1
            self.close(shared - self.depth + 1)
        for depth in range(self.depth + len(self.open), len(ids) + 1):
            self.open.append(len(self.nodes))
            parent = self.open[-2] if len(self.open) > 1 else None
            # conv_id, depth, parent's place, n_convs, n_children, n_leaves, saved_tokens, ends, bytes of the last text
            self.nodes.append([conv_id, depth, parent, 0, 0, 0, 0, _NO_ENDS, sizes[depth - 1] if depth else 0])
        last = self.nodes[self.open[-1]]
        last[0], last[3], last[7] = min(last[0], conv_id), last[3] + n, ends
        self.path = ids

    def close(self, left: int) -> None:
        """Close open nodes until ``left`` of them remain, each adding to its parent."""
        while len(self.open) > left:
            node = self.nodes[self.open.pop()]
            node[5] = node[5] or 1
            node[6] += (node[3] - 1) * node[8]
            if self.open:
                parent = self.nodes[self.open[-1]]
                parent[0] = min(parent[0], node[0])
                parent[3] += node[3]
                parent[4] += 1
                parent[5] += node[5]
                parent[6] += node[6]

    def rows(self) -> list[tuple]:
        self.close(0)
        return [
            (*node[:2], self.parent_conv_id if node[2] is None else self.nodes[node[2]][0], *node[3:8], self.above if node[2] is None else None)
            for node in self.nodes
        ]


def _swept(batches):
    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=[*_COLUMNS, "above"])

    head, sweep, done = None, None, []
    for batch in batches:
        turns = batch.column("turns")
        bounds = turns.offsets.to_pylist()
        ids, sizes = turns.values.field("id").to_pylist(), turns.values.field("bytes").to_pylist()
        columns = [batch.column(c).to_pylist() for c in ("head", "depth", "parent_conv_id", "above", "conv_id", "n", "ends")]
        for start, stop, own, depth, parent, above, *row in zip(bounds, bounds[1:], *columns):
            if own != head:
                done += sweep.rows() if sweep else []
                head, sweep = own, _Sweep(depth, parent, above)
                if len(done) >= 10_000:
                    yield batch_of(done)
                    done = []
            sweep.add(*row, ids[start:stop], sizes[start:stop])
    done += sweep.rows() if sweep else []
    if done:
        yield batch_of(done)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER_CONVERSATIONS) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node is a distinct opening: the first ``depth`` turns of its ``n_convs`` conversations, the
    smallest of which names it (``conv_id``; with ``depth`` this is a key). ``parent_conv_id`` names
    the node one turn shorter, null for the root. ``n_leaves`` counts the nodes without children in
    its subtree, itself included. ``saved_tokens`` is what computing each shared text of the subtree
    once saves, in UTF-8 bytes. ``ends_sha256`` identifies the conversations that end at the node:
    the hash of their ids, ascending and joined by commas.

    Null roles and texts count as empty, repeated rows as repeated turns; rows without a conv_id
    take no part. ``conversations`` (conv_id) adds conversations without turns, which end at the
    root. No conversation gives no node. Other columns are ignored.

    Copies of a conversation count as one in a container. A container of more than ``container``
    different ones is burst; each round bursts one turn deeper, so there are as many rounds as turns
    that so many different conversations share.
    """
    sequences = stored(turn_sequences(turns, conversations), "turn-sequences")
    active = stored(distinct_sequences(sequences).select(
        "*", F.lit(0).cast("bigint").alias("depth"), F.lit(b"").alias("head"), F.lit(None).cast("binary").alias("above"),
        F.lit(None).cast("bigint").alias("parent_conv_id")), "trie-containers")
    burst, settled = [], []
    at_node = F.size("turns") == F.col("depth")
    while True:
        sizes = active.groupBy("head", "above", "parent_conv_id", "depth").agg(
            F.count("*").alias("different"), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"),
            F.max(F.when(at_node, F.col("ends"))).alias("ends"), F.max(F.get("turns.bytes", (F.col("depth") - 1).cast("int"))).alias("bytes"),
        )
        large = stored(sizes.where(F.col("different") > container), "burst-nodes")
        if large.isEmpty():
            settled.append(active)
            break
        burst.append(large)
        settled.append(active.join(large.select("head"), "head", "left_anti"))
        deeper = active.where(~at_node).drop("above", "parent_conv_id").join(large.select("head", F.col("conv_id").alias("parent_conv_id")), "head")
        next_turn = F.get("turns.id", F.col("depth").cast("int"))
        active = stored(deeper.select(
            "conv_id", "n", "ends", "turns", (F.col("depth") + 1).alias("depth"), F.unhex(F.md5(F.concat("head", next_turn))).alias("head"),
            F.col("head").alias("above"), "parent_conv_id"), "trie-containers")

    rows = settled[0].select(active.columns)
    for more in settled[1:]:
        rows = rows.unionByName(more)
    nodes = rows.repartition("head").sortWithinPartitions("head", "turns").mapInArrow(_swept, _SWEPT)
    if not burst:
        return nodes.select(*_COLUMNS)

    nodes = stored(nodes, "trie-nodes")

    def below(tops):
        return tops.groupBy("above").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    from_containers = below(nodes.where("above is not null"))
    totals, found = from_containers, nodes
    for large in reversed(burst):
        own = (F.col("n_convs") - 1) * F.coalesce("bytes", F.lit(0))
        level = stored(large.withColumnRenamed("above", "higher").join(totals, F.col("head") == F.col("above")).select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved_tokens") + own).alias("saved_tokens"),
            F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256"), F.col("higher").alias("above")), "trie-nodes")
        found = found.unionByName(level)
        totals = from_containers.unionByName(below(level)).groupBy("above").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    return found.select(*_COLUMNS)
