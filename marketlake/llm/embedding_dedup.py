"""Near-duplicate embeddings, found in the leaves of random-projection trees.

A tree halves the vectors again and again along random directions, so close
vectors mostly end up in one leaf.  Those near a border go both ways (*spill
overlap*), and several trees with directions of their own find what one misses.
Within a leaf every vector is compared with every other.

Where a tree splits is fitted on a bounded sample; every vector is then placed.
Leaves that got too full are compared exactly too, in blocks dealt to several
tasks.  A leaf returns sums and one link per vector, never its pairs, and a pair
that meets in several leaves counts in the first one only: each side's leaves
follow from its vector, so the task can work them out again.

Equal vectors are one node.  Vectors travel as 16-bit numbers; the few pairs that
these can't decide are computed from the full vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected
from marketlake.llm.documents import table
from marketlake.llm.lookups import with_values
from marketlake.operators.dimensions import possible_matches
from marketlake.session import ensure_checkpoint_dir

#: Cosine from which vectors are linked.
COSINE = 0.95
TREES = 4
#: Vectors in a leaf, on average and without overlap.
LEAF = 1500
#: A leaf with more vectors is compared in blocks of this size.
BLOCK = 4000
#: How near to a border a vector goes both ways, as a share of the projections' standard deviation.
SPILL = 0.08
#: Vectors that the trees are fitted on.
FIT_ROWS = 20_000
#: A split is fitted on at least so many vectors; below that a level's common one is used.
FIT_LEAST = 40

_SCALE = 32767
_LEVELS = 40


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of a column of 16-bit numbers in binary, one per row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int16).reshape(len(column), -1).astype(np.float64)


class Forest:
    """Trees over vectors of one length.

    Vectors and directions are whole numbers, so projections are exact and a
    vector falls into the same leaves wherever they are worked out.
    """

    def __init__(self, sample: np.ndarray, size: int, depth: int, seed: int = 5):
        random = np.random.default_rng([seed, size])
        self.depth = depth
        self.directions = np.rint(4096 * random.standard_normal((size, TREES * depth)))
        along = sample @ self.directions if len(sample) else np.zeros((1, TREES * depth))
        self.spill = SPILL * along.std(axis=0)
        self.common = np.median(along, axis=0)
        # per tree and level the borders of all nodes that the sample can fit
        self.borders: list[list[np.ndarray]] = []
        for tree in range(TREES):
            node, borders = np.zeros(len(along), dtype=np.int64), []
            for level in range(depth):
                values, count = along[:, tree * depth + level], np.bincount(node, minlength=1 << level)
                if count.max() < FIT_LEAST:
                    break
                order = np.lexsort((values, node))
                middle = np.cumsum(count) - count + count // 2
                border = np.where(count >= FIT_LEAST, values[order][np.minimum(middle, len(order) - 1)],
                                  self.common[tree * depth + level])
                borders.append(border)
                node = 2 * node + (values > border[node])
            self.borders.append(borders)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves, one pair for each leaf that a vector lies in."""
        along = vectors @ self.directions
        rows, leaves = [], []
        for tree in range(TREES):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
            for level in range(self.depth):
                k = tree * self.depth + level
                border = self.borders[tree][level][node] if level < len(self.borders[tree]) else self.common[k]
                off = along[row, k] - border
                both = np.abs(off) < self.spill[k]
                right = off > 0
                node = 2 * node + right
                row, node = np.append(row, row[both]), np.append(node, node[both] ^ 1)
            rows.append(row)
            leaves.append(node | tree << _LEVELS)
        return np.concatenate(rows), np.concatenate(leaves)


def _padded(rows: np.ndarray, leaves: np.ndarray, n: int) -> np.ndarray:
    """Each row's leaves in a table; unused places hold numbers of their own."""
    order = np.argsort(rows, kind="stable")
    count = np.bincount(rows, minlength=n)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
    out = -1 - np.arange(n * count.max(), dtype=np.int64).reshape(n, -1)
    out[rows[order], place] = leaves[order]
    return out


def _first_meetings(lists: np.ndarray, i: np.ndarray, j: np.ndarray, leaf: int, size: int = 1 << 12) -> np.ndarray:
    """Whether this leaf is the first that both vectors of a pair lie in."""
    first = np.ones(len(i), dtype=bool)
    for start in range(0, len(i), size):
        a, b = lists[i[start:start + size]], lists[j[start:start + size]]
        earlier = (a[:, :, None] == b[:, None, :]) & (a < leaf)[:, :, None] & (a >= 0)[:, :, None]
        first[start:start + size] = ~earlier.any(axis=(1, 2))
    return first


def compare(forest: Forest, leaf: int, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray,
            block: np.ndarray | None, cosine: float, rows: int = 512) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Links within a leaf: node, one node it is linked with, and how many vectors its new links reach.

    The last is -1 for pairs too close to the threshold to tell.  With ``block``,
    only vectors of different blocks are compared.
    """
    n, lists = len(nodes), None
    error = 1.1 * np.sqrt(vectors.shape[1]) / _SCALE  # both vectors' rounding, with some room
    root, found = np.arange(n), np.zeros(n, dtype=np.int64)
    unsure: tuple[list, list] = ([], [])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for start in range(0, n, rows):
        alike = units[start:start + rows] @ units[start:].T
        i, j = np.nonzero(alike >= cosine - error)
        value = alike[i, j]
        i, j = i + start, j + start
        keep = i < j if block is None else (i < j) & (block[i] != block[j])
        i, j, value = i[keep], j[keep], value[keep]
        if not len(i):
            continue
        if lists is None:
            lists = _padded(*forest.leaves(vectors), n)
        new = _first_meetings(lists, i, j, leaf)
        i, j, sure = i[new], j[new], value[new] >= cosine + error
        unsure[0].append(nodes[i[~sure]])
        unsure[1].append(nodes[j[~sure]])
        i, j = i[sure], j[sure]
        np.add.at(found, i, copies[j])
        np.add.at(found, j, copies[i])
        while True:  # all that is linked so far takes the smallest place
            least = root.copy()
            np.minimum.at(least, i, root[j])
            np.minimum.at(least, j, root[i])
            np.minimum.at(least, root, least)
            least = least[least]
            if (least == root).all():
                break
            root = least
    has = np.flatnonzero(found)
    count = sum(map(len, unsure[0]))
    return ([nodes[has], *unsure[0]], [nodes[root[has]], *unsure[1]], [found[has], np.full(count, -1)])


def usable_vector() -> Column:
    """Whether ``embedding`` has a direction: it is not null or zero, and has no null, infinite or NaN components."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for vector in batch.column("embedding"):
            values = vector.values.to_numpy(zero_copy_only=False)
            values = values / np.abs(values).max()  # so that squares neither vanish nor overflow
            units.append(np.rint(values / np.linalg.norm(values) * _SCALE).astype(np.int16).tobytes())
        yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("vec_id", "name", "name2")), pa.array(units, pa.binary())],
                                         names=["vec_id", "name", "name2", "unit"])


def link_near_vectors(vectors: DataFrame, cosine: float = COSINE, leaf: int = LEAF) -> DataFrame:
    """Group vectors that are linked by a cosine of at least ``cosine``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers.  No link
    below the threshold is made, and the trees find nearly all above it.
    Vectors of different lengths are not linked, and neither are null and zero
    vectors and those with null, infinite or NaN components.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    with it directly), ``component_id`` (the smallest ``vec_id`` reachable over
    links, itself included) and ``kept`` (``vec_id`` is that one).  Rows without
    ``vec_id`` are left out; rows that repeat one count each.  Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    named = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"),
                                                       F.col("embedding").cast("array<double>").alias("embedding"))
    # two checksums name a vector
    usable = named.where(usable_vector()).withColumns(
        {"name": F.xxhash64("embedding"), "name2": F.xxhash64(F.lit(7), "embedding")})
    # equal vectors are one node, named after the smallest id; copies collapse before they are shuffled
    nodes = (usable.mapInArrow(_rounded, "vec_id long, name long, name2 long, unit binary")
             .groupBy("name", "name2").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
                                           F.first("unit").alias("unit")).checkpoint())
    total = nodes.count()
    depth = min(_LEVELS, max(0, int(np.ceil(np.log2(max(total, 1) / leaf)))))
    sample = nodes.select("unit")
    if total > FIT_ROWS:
        sample = sample.sample(min(1.0, 1.2 * FIT_ROWS / total), seed=3).limit(FIT_ROWS)
    drawn: dict[int, list[bytes]] = {}
    for row in sample.collect():
        drawn.setdefault(len(row.unit) // 2, []).append(row.unit)
    fitted = spark.sparkContext.broadcast(
        {size: Forest(whole_numbers(pa.array(units, pa.binary())), size, depth) for size, units in drawn.items()})

    def forest(size: int) -> Forest:
        return fitted.value.get(size) or Forest(np.zeros((0, size)), size, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch.column("unit")).to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                rows, leaves = forest(length // 2).leaves(whole_numbers(part.column("unit")))
                part = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), length // 2)), pa.array(leaves), *part.columns],
                    names=["size", "leaf", *part.schema.names])

    def placed(columns: list[str]) -> DataFrame:
        kinds = {"node": "long", "copies": "long", "unit": "binary"}
        return nodes.select(*columns).mapInArrow(place, ", ".join(["size long, leaf long", *(f"{c} {kinds[c]}" for c in columns)]))

    full = (placed(["unit"]).groupBy("size", "leaf").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > BLOCK)
            .select("size", "leaf", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks")))
    # each block of a full leaf meets every other one, and itself
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(other, "block").alias("low"), F.greatest(other, "block").alias("high")))
    cells = (placed(["node", "copies", "unit"]).join(full, ["size", "leaf"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", block)
             .select("size", "leaf", "block", "node", "copies", "unit", F.inline(meets)))

    def within(group: pa.Table) -> pa.Table:
        size, at = group.column("size")[0].as_py(), group.column("leaf")[0].as_py()
        columns = [group.column(x).to_numpy() for x in ("node", "copies")]
        block = None if group.column("low")[0] == group.column("high")[0] else group.column("block").to_numpy()
        a, b, links = compare(forest(size), at, *columns, whole_numbers(group.column("unit").combine_chunks()), block, cosine)
        return pa.table([pa.array(np.concatenate(x).astype(np.int64)) for x in (a, b, links)], names=["a", "b", "links"])

    found = cells.groupBy("size", "leaf", "low", "high").applyInArrow(within, "a long, b long, links long").checkpoint()
    exact = _decided(found.where("links < 0").select("a", "b"), usable, nodes, cosine)
    component = connected(found.where("links >= 0").select("a", "b").union(exact.select("a", "b")))
    least = component.groupBy("component").agg(F.min("node").alias("component_id"))
    links = (found.where("links >= 0").select("a", "links")
             .union(exact.select("a", "copies_b")).union(exact.select("b", "copies_a"))
             .groupBy("a").agg(F.sum("links").alias("links")))
    grouped = (nodes.select("name", "name2", "node", "copies")
               .join(links.withColumnRenamed("a", "node"), "node", "left")
               .join(component.join(least, "component").select("node", "component_id"), "node", "left")
               .select("name", "name2", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "node").alias("component_id")).checkpoint())
    rows = usable.select("vec_id", "name", "name2")
    linked = with_values(rows, grouped, ["name", "name2"], "copies", grouped.agg(F.sum("copies")).first()[0] or 0)
    alone = named.where(~usable_vector()).select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.select("vec_id", "n_links", "component_id").union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _decided(pairs: DataFrame, usable: DataFrame, nodes: DataFrame, cosine: float) -> DataFrame:
    """Pairs that the full vectors link, with how many copies each side has."""
    if pairs.isEmpty():
        return pairs.withColumns({"copies_a": F.lit(0), "copies_b": F.lit(0)})
    wanted = pairs.select(F.col("a").alias("vec_id")).union(pairs.select("b")).distinct()
    full = (possible_matches(usable, "vec_id", wanted).join(nodes.select("name", "name2", F.col("node").alias("vec_id"), "copies"),
                                                          ["name", "name2", "vec_id"])
            .dropDuplicates(["vec_id"]).select("vec_id", "copies", "embedding"))

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, value: total + value)

    a, b = (full.select(F.col("vec_id").alias(x), F.col("copies").alias(f"copies_{x}"), F.col("embedding").alias(f"v_{x}")) for x in "ab")
    alike = dot("v_a", "v_b") / F.sqrt(dot("v_a", "v_a")) / F.sqrt(dot("v_b", "v_b"))
    return pairs.distinct().join(a, "a").join(b, "b").where(alike >= cosine).select("a", "b", "copies_a", "copies_b").checkpoint()


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding its links and the group of near duplicates it belongs to."""
    return link_near_vectors(table(spark, folder, "embeddings"))
