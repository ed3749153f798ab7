"""A prefix trie of conversations: which beginnings they share, and what sharing would save.

Every turn has an id of ``ID_BYTES`` bytes, so a conversation is a byte string
and the trie a radix tree over such strings.  Each task folds its conversations
into an *adaptive radix tree*: bytes that all keys below a node share are
compressed into it, and a node's layout grows with its children.  A prefix held
by a million conversations leaves the task as one row, so what is shuffled and
summed afterwards has no hot keys.  Splits inside a turn's id are the tree's own
affair: only depths that end a turn become nodes.

Sums over subtrees need no walk over the whole trie.  A node belongs to the
smallest conversation that holds it, and a conversation owns all its nodes from
some depth on.  What a subtree holds is then a sum over conversations again, and
a second pass of the same trees finds it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.lookups import with_values
from marketlake.session import scratch_path

ID_BYTES = 16
#: Bytes of keys that a task folds into one tree.
TREE_BYTES = 16 << 20
#: A node's list of conversations is put together from blocks of at most 2 to this power.
BLOCK_BITS = 10

_NONE = b"\xff" * 256


class Node:
    """A node of the tree: ``end`` is its depth in bytes, ``key`` any key below it.

    Up to 16 children are searched in a string of their first bytes, up to 48
    are found through a table of places, and more lie in a table of their own.
    """

    __slots__ = ("key", "end", "here", "bytes", "kids")

    def __init__(self, key: int, end: int):
        self.key, self.end = key, end
        self.here: list[int] = []  # keys that end in this node
        self.bytes: bytearray | None = bytearray()
        self.kids: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.kids[byte]
        place = self.bytes.find(byte) if len(self.bytes) < 256 else self.bytes[byte]
        return self.kids[place] if 0 <= place < len(self.kids) else None

    def put(self, byte: int, kid: Node) -> None:
        """Add a child, or put another in its place."""
        if self.bytes is None:
            self.kids[byte] = kid
            return
        small = len(self.bytes) < 256
        place = self.bytes.find(byte) if small else self.bytes[byte]
        if 0 <= place < len(self.kids):
            self.kids[place] = kid
            return
        self.kids.append(kid)
        if small:
            self.bytes.append(byte)
            if len(self.kids) > 16:
                table = bytearray(_NONE)
                for i, b in enumerate(self.bytes):
                    table[b] = i
                self.bytes = table
            return
        self.bytes[byte] = len(self.kids) - 1
        if len(self.kids) > 48:
            kids: list[Node | None] = [None] * 256
            for b, i in enumerate(self.bytes):
                if i < len(self.kids):
                    kids[b] = self.kids[i]
            self.bytes, self.kids = None, kids

    def ordered(self) -> list[Node]:
        return [kid for kid in self.kids if kid]


def _shared(one: bytes, two: bytes) -> int:
    """How many bytes two strings of one length begin with alike."""
    if one == two:
        return len(one)
    apart = int.from_bytes(one) ^ int.from_bytes(two)
    return len(one) - (apart.bit_length() + 7) // 8


def radix_tree(keys: list[bytes]) -> Node:
    root = Node(0, 0)
    for i, key in enumerate(keys):
        node, at = root, 0
        while True:
            at = node.end
            if at == len(key):
                node.here.append(i)
                break
            kid = node.child(key[at])
            if kid is None:
                leaf = Node(i, len(key))
                leaf.here.append(i)
                node.put(key[at], leaf)
                break
            stop = min(kid.end, len(key))
            same = at + _shared(key[at:stop], keys[kid.key][at:stop])
            if same < kid.end:  # the compressed bytes part here
                fork = Node(i, same)
                node.put(key[at], fork)
                fork.put(keys[kid.key][same], kid)
                kid = fork
            node = kid
    return root


def prefix_sums(rows: list[dict]) -> dict[str, list]:
    """Every turn-aligned prefix of some conversations, with sums over those that hold it.

    A row has the conversation's ``key``, its ``conv_id``, the ``sizes`` of its
    texts, the depth ``own`` from which it counts them, and ``leaves``.
    """
    keys = [row["key"] for row in rows]
    # nodes in an order that puts parents first
    names, up, depths, sizes = [b""], [-1], [0], [0]
    members, least, leaves, counted = [0], [None], [0], [0]
    dropped = [0]
    path = [0]
    stack = [(radix_tree(keys), 0)]
    while stack:
        node, depth = stack.pop()
        del path[depth + 1:]
        key, texts = keys[node.key], rows[node.key]["sizes"]
        for depth in range(depth + 1, node.end // ID_BYTES + 1):
            parent = path[-1]
            path.append(len(names))
            names.append(hashlib.md5(names[parent] + key[(depth - 1) * ID_BYTES:depth * ID_BYTES]).digest())
            up.append(parent)
            depths.append(depth)
            sizes.append(texts[depth - 1])
            for column, zero in ((members, 0), (least, None), (leaves, 0), (counted, 0), (dropped, 0)):
                column.append(zero)
        last = path[-1]
        for i in node.here:
            row = rows[i]
            members[last] += 1
            leaves[last] += row["leaves"]
            least[last] = row["conv_id"] if least[last] is None else min(least[last], row["conv_id"])
            counted[last] += 1
            dropped[path[row["own"]]] += 1
        stack += [(kid, len(path) - 1) for kid in node.ordered()]
    saved = [0] * len(names)
    for i in range(len(names) - 1, -1, -1):
        saved[i] += counted[i] * sizes[i]
        parent = up[i]
        if parent >= 0:
            members[parent] += members[i]
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
            counted[parent] += counted[i] - dropped[i]
            least[parent] = least[i] if least[parent] is None else min(least[parent], least[i])
    return {"node": names, "parent": [names[i] if i >= 0 else None for i in up], "depth": depths, "conv_id": least,
            "members": members, "leaves": leaves, "bytes": saved}


_SCHEMA = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                     ("members", pa.int64()), ("leaves", pa.int64()), ("bytes", pa.int64())])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            size += len(row["key"]) + ID_BYTES
            if size > TREE_BYTES:
                yield pa.RecordBatch.from_pydict(prefix_sums(rows), schema=_SCHEMA)
                rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pydict(prefix_sums(rows), schema=_SCHEMA)


def _folded(rows: DataFrame) -> DataFrame:
    """Sums per node over all conversations; ``rows`` as in ``prefix_sums``."""
    return (rows.select("key", "conv_id", "sizes", "own", "leaves")
            .mapInArrow(_fold, "node binary, parent binary, depth long, conv_id long, members long, leaves long, bytes long")
            .groupBy("node", "parent", "depth")
            .agg(F.min("conv_id").alias("conv_id"), *(F.sum(x).alias(x) for x in ("members", "leaves", "bytes"))))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's blocks of ids, which come in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        yield _hashed(done)
    if node is not None:
        yield _hashed([(node, digest.hexdigest())])


def _hashed(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _turn_id(message: Column) -> Column:
    """A turn's id in hexadecimal digits: the same for equal roles and texts."""
    role, text = _text(message["role"]), _text(message["text"])
    both = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.substring(F.sha2(both.cast("binary"), 256), 1, 2 * ID_BYTES)


def messages_of(turns: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each group of ``keys``, with its turns in an array ``messages``.

    Turns are ordered by ``turn``, null first, and those that share a number by role and text.
    """
    turn = F.struct(F.col("turn"), _text(F.col("role")).alias("role"), _text(F.col("text")).alias("text"))
    return turns.groupBy(*keys).agg(F.sort_array(F.collect_list(turn)).alias("messages"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all beginnings that conversations share.

    ``conversations`` has ``conv_id`` and ``messages``, an array of structs with
    ``role`` and ``text``; null ones read as empty.  Other columns and fields are
    ignored.  A node is a distinct sequence of a conversation's first turns; all
    conversations hold the root, which has none.  Conversations without an id are
    left out.  Of rows that share an id one counts, so a repeated row changes nothing.

    Returns one row per node: ``conv_id`` (the smallest that holds it), ``depth``
    (turns), ``parent_conv_id`` (the parent's ``conv_id``, null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree, which includes itself), ``saved_tokens`` (over its subtree: UTF-8
    bytes of the last turn's text, for each holder but one) and ``ends_sha256``
    (of the ids of the conversations that end here, in ascending order, joined by
    commas).  Without conversations there are no nodes.
    """
    spark = conversations.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    ids = F.coalesce(F.transform("messages", _turn_id), F.array().cast("array<string>"))
    sizes = F.transform("messages", lambda m: F.octet_length(_text(m["text"])).cast("long"))
    keys = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), ids.alias("ids"),
        F.coalesce(sizes, F.array().cast("array<long>")).alias("sizes"))
    keys = keys.groupBy("conv_id").agg(F.min(F.struct("ids", "sizes")).alias("it"))
    name = F.aggregate("it.ids", F.lit(""), lambda node, turn: F.md5(F.unhex(F.concat(node, turn))))
    keys = stored(keys.select("conv_id", F.unhex(F.array_join("it.ids", "")).alias("key"), "it.sizes",
                              F.unhex(name).alias("node")), "conversation-keys")
    nodes = stored(_folded(keys.withColumns({"own": F.lit(0), "leaves": F.lit(0)})), "conversation-nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))),
                   "conversation-children")
    # whose nodes are whose: below the first node that a conversation owns, parents are its own too
    first = F.struct("depth", "node", "parent")
    owners = stored(nodes.groupBy("conv_id").agg(F.min(first).alias("first"), F.count_if(F.col("n_children") == 0).alias("leaves")),
                    "conversation-owners")
    distinct = _folded(keys.join(owners.select("conv_id", F.col("first.depth").alias("own"), "leaves"), "conv_id")).select(
        "node", F.col("leaves").alias("n_leaves"), F.col("bytes").alias("once"))

    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    parents = with_values(owners.select("first.node", "first.parent"), parents, ["parent"], "n_children", nodes.count()).drop("parent")

    block = F.shiftright("conv_id", BLOCK_BITS)
    ends = (keys.groupBy("node", block.alias("block"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))
    own_parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return (nodes.join(distinct, "node").join(parents, "node", "left").join(ends, "node", "left").select(
        "conv_id", "depth", own_parent.alias("parent_conv_id"), F.col("members").alias("n_convs"), "n_children", "n_leaves",
        (F.col("bytes") - F.col("once")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
