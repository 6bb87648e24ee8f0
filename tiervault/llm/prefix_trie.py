"""The prefix tree of a set of conversations, from vertical bitmaps.

Conversations that open with the same turns share the work of reading them. Each node of the tree
is one sequence of first turns, and its members are the conversations that start with it.

Conversations are dealt to shards by ranges of their ids. A shard keeps one bitset per (position, turn):
which of its conversations have that turn there. Going down from the root, the members of a node
intersected with the bitsets of the next position are its children. A node that several shards hold is
added up from its counts and lists there, so a node shared by a third of all conversations costs one row per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiervault.llm.components import stored

#: A shard ends with the conversation that brings it to so many conversations, or turns.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 17
_ROOT = b""

_NODE = "shard long, node binary, parent binary, depth long, chars long, members long, least long, ends array<long>"
_SUMS = "node binary, parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


class _Shard:
    """Bitsets of one shard. Bit i stands for its i-th conversation, in the order of the ids."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []  # per conversation: each turn's key and length
        self.having: dict[tuple[int, bytes], int] = {}  # (position, turn) -> the conversations with that turn there
        self.longer: list[int] = []  # position -> the conversations that reach it
        self.n_turns = 0

    def add(self, conv_id: int, turn: bytes | None, chars: int) -> None:
        """The next turn in order; a NULL turn only makes the conversation known."""
        if not self.ids or self.ids[-1] != conv_id:
            self.ids.append(conv_id)
            self.turns.append([])
        if turn is None:
            return
        bit, position = 1 << (len(self.ids) - 1), len(self.turns[-1])
        self.turns[-1].append((turn, chars))
        self.having[position, turn] = self.having.get((position, turn), 0) | bit
        if position == len(self.longer):
            self.longer.append(0)
        self.longer[position] |= bit
        self.n_turns += 1

    def nodes(self) -> Iterator[tuple]:
        """Depth first, every node with its parent, depth, last turn's length, members, least member and ends."""
        waiting = [(_ROOT, None, 0, 0, (1 << len(self.ids)) - 1)]
        while waiting:
            node, parent, depth, chars, members = waiting.pop()
            going = members & self.longer[depth] if depth < len(self.longer) else 0
            yield self.ids[0], node, parent, depth, chars, members.bit_count(), self.ids[_lowest(members)], self._ids(members & ~going)
            while going:
                turn, n = self.turns[_lowest(going)][depth]
                child = going & self.having[depth, turn]
                waiting.append((hashlib.blake2b(node + turn, digest_size=16).digest(), node, depth + 1, n, child))
                going &= ~child

    def _ids(self, bits: int) -> list[int]:
        found = []
        while bits:
            found.append(self.ids[_lowest(bits)])
            bits &= bits - 1
        return found


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _shard_nodes(batches: Iterator[pa.RecordBatch], shard_conversations: int) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard; rows come in the order of conv_id and turn."""
    schema = pa.schema(
        [("shard", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64())]
        + [("members", pa.int64()), ("least", pa.int64()), ("ends", pa.list_(pa.int64()))]
    )

    def emitted(shard: _Shard) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in shard.nodes():
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    shard = _Shard()
    for batch in batches:
        for conv_id, turn, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn_key", "chars"))):
            full = len(shard.ids) >= shard_conversations or shard.n_turns >= SHARD_TURNS
            if full and shard.ids[-1] != conv_id:
                yield from emitted(shard)
                shard = _Shard()
            shard.add(conv_id, turn, chars)
    if shard.ids:
        yield from emitted(shard)


def _subtree_sums(rows: pa.Table) -> pa.Table:
    """What one shard adds to the sums of its nodes.

    Every node counts in one shard only: the one that holds its least member, which is also a member of
    all nodes above it.
    """
    table = rows.sort_by([("depth", "descending")]).to_pydict()
    place = {node: i for i, node in enumerate(table["node"])}
    children, leaves, saved, parents = ([0] * len(place) for _ in range(4))
    for i, parent in enumerate(table["parent"]):
        counts = table["least"][i] == table["conv_id"][i]
        if counts:
            leaves[i] += table["n_ends"][i] == table["n_convs"][i]
            saved[i] += (table["n_convs"][i] - 1) * table["chars"][i]
        parents[i] = None
        if parent is not None:
            above = place[parent]
            parents[i] = table["conv_id"][above] if counts else None
            children[above] += counts
            leaves[above] += leaves[i]
            saved[above] += saved[i]
    columns = [pa.array(table["node"], pa.binary()), *(pa.array(c, pa.int64()) for c in (parents, children, leaves, saved))]
    return pa.Table.from_arrays(columns, ["node", "parent_conv_id", "n_children", "n_leaves", "saved_tokens"])


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ends; rows come in the order of node and ends. Only one digest is open."""
    current, digest = None, None
    for batch in batches:
        nodes, found = [], []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            text = ",".join(map(str, ends))
            if node == current:
                digest.update(b"," + text.encode())
                continue
            if current is not None:
                nodes.append(current)
                found.append(digest.hexdigest())
            current, digest = node, hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(found, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per distinct sequence of first turns, the textless root included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns stand in the order of
    ``turn``, NULL first, equal numbers in a fixed order of their contents. A NULL role or text is empty,
    repeated rows are turns of their own, and rows without conv_id take no part. ``conversations`` (conv_id) may
    name conversations without turns; they are members of the root. Without any conversation there is no node.
    A task holds one shard: ``shard_conversations`` conversations without their texts, about 100 bytes a turn.

    conv_id (the least member), depth, parent_conv_id (the parent's conv_id), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, itself included), saved_tokens (over the subtree: members
    but one, times the characters of the node's last text), ends_sha256 (of the ids, ascending and joined by
    commas, of the members that have no further turn).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", "turn", key.alias("turn_key"), F.char_length(text).cast("long").alias("chars"))
    if conversations is not None:
        known = conversations.select("conv_id").withColumn("chars", F.lit(0).cast("long"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    rows = stored(rows.filter("conv_id IS NOT NULL").withColumn("conv_id", F.col("conv_id").cast("long")), "turns")
    dealt = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "turn_key")
    pieces = stored(dealt.mapInArrow(lambda batches: _shard_nodes(batches, shard_conversations), _NODE), "shard-nodes")

    nodes = pieces.groupBy("node").agg(
        F.min("least").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("members").alias("n_convs"), F.sum(F.size("ends")).alias("n_ends"),
    )
    nodes = stored(nodes, "nodes")
    placed = pieces.drop("ends", "members", "depth").join(nodes, "node")
    sums = placed.groupBy("shard").applyInArrow(_subtree_sums, _SUMS)
    sums = sums.groupBy("node").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    )
    ended = pieces.filter(F.size("ends") > 0).select("node", "ends")
    digests = ended.repartition("node").sortWithinPartitions("node", "ends").mapInArrow(_end_digests, "node binary, ends_sha256 string")
    found = nodes.join(sums, "node").join(digests, "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
