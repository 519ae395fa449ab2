"""The prefix trie of conversations: what they share from the first turn on.

Every distinct sequence of first turns is a node. The trie shows which openings can
be stored, encoded or cached once, and how many words that saves.

1. A turn becomes a 64-bit id of its role and text, so a conversation is a byte string of
   eight bytes a turn, and a shared opening is a shared prefix.
2. The strings are sorted over all tasks and cut into blocks. Each block goes into an
   adaptive radix tree: common stretches are one edge, and a tree node changes its layout as
   it gains children. Nodes of the trie are the whole turns along the edges.
3. Only prefixes of a block's first or last string can go on in the next block. These few
   nodes are added up between blocks; all others are final.

Turns are ordered by ``turn``, nulls first; of equal numbers the smaller id comes first. Null
role and text count as empty. Rows without ``conv_id`` are left out. Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import WORD, narrow, stored

TURN_BYTES = 8
#: Conversations in one radix tree.
BLOCK_CONVERSATIONS = 10_000

NODES = ("prefix binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, words long, ends string, first_end long")


class FewChildren:
    """Children by their sorted first bytes: room for 4, then 16."""

    __slots__ = ("first", "nodes", "room")

    def __init__(self):
        self.first, self.nodes, self.room = bytearray(), [], 4

    def get(self, byte: int) -> RadixNode | None:
        at = self.first.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: RadixNode) -> FewChildren | ManyChildren:
        at = bisect_left(self.first, byte)
        if at < len(self.first) and self.first[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            if self.room == 16:
                return ManyChildren(self).put(byte, node)
            self.room = 16
        self.first.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def ascending(self) -> list[RadixNode]:
        return self.nodes


class ManyChildren:
    """Children by a table of all 256 bytes: places in a list of up to 48, then the children themselves."""

    __slots__ = ("places", "nodes")

    def __init__(self, few: FewChildren):
        self.places, self.nodes = bytearray(256), [None, *few.nodes]
        for place, byte in enumerate(few.first, 1):
            self.places[byte] = place

    def get(self, byte: int) -> RadixNode | None:
        return self.nodes[self.places[byte] if self.places else byte]

    def put(self, byte: int, node: RadixNode) -> ManyChildren:
        if self.places and not self.places[byte]:
            if len(self.nodes) > 48:
                self.nodes, self.places = [self.nodes[place] for place in self.places], None
            else:
                self.places[byte] = len(self.nodes)
                self.nodes.append(None)
        self.nodes[self.places[byte] if self.places else byte] = node
        return self

    def ascending(self) -> list[RadixNode]:
        found = (self.nodes[place] for place in self.places) if self.places else self.nodes
        return [node for node in found if node]


class RadixNode:
    """The end of an edge; ``ends`` lists the conversations whose string ends here, ``words`` their turns' words."""

    __slots__ = ("edge", "children", "ends", "words")

    def __init__(self, edge: bytes, ends: list[int] = (), words: list[int] = ()):
        self.edge, self.children, self.ends, self.words = edge, FewChildren(), ends, words


def insert(root: RadixNode, key: bytes, ends: list[int], words: list[int]) -> None:
    """Add the conversations ``ends``, all with the string ``key``, which the tree does not hold yet."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.put(key[at], RadixNode(key[at:], ends, words))
            return
        edge, shared = child.edge, len(child.edge)
        if key[at : at + shared] != edge:
            shared = next(i for i, byte in enumerate(edge) if key[at + i : at + i + 1] != edge[i : i + 1])
            fork = RadixNode(edge[:shared])
            child.edge = edge[shared:]
            fork.children = fork.children.put(edge[shared], child)
            node.children = node.children.put(key[at], fork)
            child = fork
        node, at = child, at + shared
    node.ends, node.words = ends, words


def trie_rows(keys: list[bytes], ids: list[int], words: list[list[int]]) -> list[list]:
    """The trie nodes of sorted strings, in the columns ``NODES``. Nodes that may go on in another
    block have a ``prefix``, and their children, leaves and savings count final nodes only."""
    root = RadixNode(b"")
    at = 0
    for key, same in groupby(keys):
        stop = at + sum(1 for _ in same)
        insert(root, key, ids[at:stop], words[at])
        at = stop
    first, last = keys[0], keys[-1]

    # Parents come before their children, so going backwards sums subtrees without recursion.
    order = [(root, -1, b"")]
    for place, (node, _, path) in enumerate(order):
        order.extend((child, place, path + child.edge) for child in node.children.ascending())
    below = [[0, None, 0, 0, [], node.words] for node, _, _ in order]
    rows = []
    for place in range(len(order) - 1, -1, -1):
        node, parent, path = order[place]
        n, smallest, leaves, saved, tops, turns = below[place]
        n += len(node.ends)
        smallest = min([*node.ends[:1], *([] if smallest is None else [smallest])])
        begin = len(path) - len(node.edge)
        for depth in range(len(path) // TURN_BYTES, begin // TURN_BYTES if node.edge else -1, -1):
            prefix, own = path[: depth * TURN_BYTES], node.ends if depth * TURN_BYTES == len(path) else ()
            open_ = first.startswith(prefix) or last.startswith(prefix)
            final = [row for row in tops if row[0] is None]
            last_words = turns[depth - 1] if depth else 0
            if not open_:
                leaves, saved = leaves or 1, saved + (n - 1) * last_words
            ends = ",".join(map(str, own))
            row = [prefix if open_ else None, None, smallest, depth, None, n, len(final), leaves, saved, last_words,
                   ends if open_ else hashlib.sha256(ends.encode()).hexdigest(), own[0] if own else None]
            for child in final:
                child[1 if open_ else 4] = prefix if open_ else smallest
            rows.append(row)
            tops = [row]
        if parent >= 0:
            above = below[parent]
            above[0] += n
            above[1] = smallest if above[1] is None else min(above[1], smallest)
            above[2] += leaves
            above[3] += saved
            above[4] += tops
            above[5] = above[5] or turns
    return rows


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The trie nodes of sorted conversations, block by block."""
    names = [column.split()[0] for column in NODES.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 8, pa.string(), pa.int64()]

    def nodes(block: pa.RecordBatch) -> pa.RecordBatch:
        rows = trie_rows(*(block.column(c).to_pylist() for c in ("key", "conv_id", "words")))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    for batch in batches:
        for start in range(0, len(batch), BLOCK_CONVERSATIONS):
            yield nodes(batch.slice(start, BLOCK_CONVERSATIONS))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each prefix's lists of ids, joined in order. Rows come sorted, so only one digest is held."""
    at, digest = None, None
    rows = lambda: pa.RecordBatch.from_pydict({"prefix": pa.array([at], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for prefix, ends in zip(batch.column("prefix").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if prefix == at:
                digest.update(b"," + ends.encode())
                continue
            if digest:
                yield rows()
            at, digest = prefix, hashlib.sha256(ends.encode())
    if digest:
        yield rows()


def _joined_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes that several blocks may share, added up: ``prefix`` and the columns of the result."""
    upper = lambda depth: F.expr(f"substring(prefix, 1, cast({TURN_BYTES} * ({depth}) as int))")
    shared = nodes.where("prefix is not null")
    total = shared.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    total = stored(total, "shared-nodes")
    below = total.where("depth > 0").groupBy(upper("depth - 1").alias("prefix")).agg(F.count("*").alias("more"))
    total = total.join(below, "prefix", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # What a shared node adds by itself also counts in the subtrees of all nodes above it.
    own = total.select("prefix", F.explode(F.sequence(F.lit(0).cast("long"), "depth")).alias("above"),
                       F.when(F.col("n_children") == 0, 1).otherwise(0).alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    own = own.groupBy(upper("above").alias("prefix")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    parents = total.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = shared.where("first_end is not null").repartition("prefix").sortWithinPartitions("prefix", "first_end")
    ends = ends.select("prefix", "ends").mapInArrow(_digests, "prefix binary, ends_sha256 string")
    total = total.join(own, "prefix").withColumn("parent", F.when(F.col("depth") > 0, upper("depth - 1")))
    return total.join(parents, "parent", "left").join(ends, "prefix", "left").select(
        "prefix", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns, ``parent_conv_id`` the
    parent's ``conv_id``, ``n_convs`` how many conversations start so, ``n_children`` how many ways they go on and
    ``n_leaves`` how many nodes of the subtree end there. ``saved_tokens`` is how many words of the subtree need not be
    stored again, and ``ends_sha256`` a digest of the ascending ids of conversations that end here, joined by commas.
    ``conversations`` may list further ``conv_id`` values, of conversations without turns.
    """
    turn_id = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    turn = F.struct("turn", turn_id.alias("id"), n_words.alias("words"))
    paths = turns.where("conv_id is not null").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        paths = paths.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    paths = paths.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    as_bytes = F.transform("turns", lambda t: F.lpad(F.hex(t["id"]), 2 * TURN_BYTES, "0"))
    keys = stored(paths.select("conv_id", F.unhex(F.array_join(as_bytes, "")).alias("key"), F.col("turns.words").alias("words")), "conversation-keys")
    nodes = stored(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_blocks, NODES), "nodes")
    shared = stored(_joined_nodes(nodes), "joined-nodes")
    parents = narrow(shared.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("shared_parent")))
    final = nodes.where("prefix is null").join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
    return final.unionByName(shared.drop("prefix"))
