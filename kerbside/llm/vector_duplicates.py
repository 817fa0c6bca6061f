"""Near-duplicate vectors by an exact metric range join.

Vectors of length 1 are at most r apart if their cosine is at least
1 - r*r/2.  Pivots, drawn from the vectors, split space into cells: a vector's
home is the cell of its nearest pivot.  The triangle inequality on the plane
between two pivots tells which other cells a vector within r could live in.

The vectors of a cell are stored in blocks of bounded size.  Each two blocks
whose cells are in reach of each other are compared once, by a product of their
matrices.  Tasks read the blocks from where they are stored, so however many
cells a vector can reach, it is written once.  Equal vectors are one node from
the start.  A block knows the groups that its own vectors form, and two blocks
return one edge for each two groups that a link joins, not every pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.linkage import connected_components
from kerbside.session import materialize

#: Vectors of a block, rows of a product at a time, pivots at most (they are sent to every task), and parts that blocks are read in.
BLOCK, BATCH, PIVOTS, PARTS = 4096, 1024, 1024, 48


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """`(id, node, vector)`: node names the vector; both are null where it can't have a cosine."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch["vector"].to_pylist():
                value = np.array(value if value and None not in value else [0.0], float)
                largest = np.abs(value).max()
                if not (largest > 0 and math.isfinite(largest)):
                    found.append(None)
                    continue
                value = value / largest
                found.append((value / np.linalg.norm(value) + 0.0).tobytes())
            names = [v and xxhash.xxh3_128_digest(v) for v in found]
            yield pa.record_batch([batch["id"], pa.array(names, pa.binary()), pa.array(found, pa.binary())], ["id", "node", "vector"])

    return vectors.mapInArrow(unit, f"id {id_type}, node binary, vector binary")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Shorter vectors are filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, value in zip(out, column):
        own = np.frombuffer(value.as_buffer())
        row[: len(own)] = own
    return out


def _links(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of `a` and of `b` whose cosine is at least `cosine`, some rows of `a` at a time.

    Single precision, with room for its error, tells which rows are worth a product in double precision.
    """
    short, room = b.astype(np.float32).T, 1e-5 + 1e-6 * a.shape[1]
    for start in range(0, len(a), BATCH):
        near = a[start : start + BATCH].astype(np.float32) @ short >= cosine - room
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if len(rows):
            i, j = np.nonzero(a[start + rows] @ b[columns].T >= cosine)
            yield start + rows[i], columns[j]


def _groups(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector, the first one that links within the block lead to."""
    linked = np.zeros((len(vectors),) * 2, bool)
    for i, j in _links(vectors, vectors, cosine):
        linked[i, j] = linked[j, i] = True
    group = np.arange(len(vectors))
    waiting = linked.sum(axis=1) > 1
    for first in range(len(vectors)):
        reached = np.array([first]) if waiting[first] else []
        while len(reached):
            waiting[reached], group[reached] = False, first
            reached = np.flatnonzero(linked[reached].any(axis=0) & waiting)
    return group


def _reach(pivots: np.ndarray, others: np.ndarray, cosine: float) -> np.ndarray:
    """How much nearer (by cosine) than another cell's pivot its own may be to a vector with links into that cell."""
    return math.sqrt(2 - 2 * cosine) * np.sqrt(np.maximum(0, 2 - 2 * pivots @ others.T)) + 1e-9


def _compared(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """`(a, b, links)` of each two blocks: links of a vector (b null), and edges that join what is linked."""

    def result(a: np.ndarray, b: np.ndarray | None, links: np.ndarray | None) -> pa.RecordBatch:
        columns = [pa.array(x.tolist(), pa.binary()) if x is not None else pa.nulls(len(a), pa.binary()) for x in (a, b)]
        return pa.record_batch([*columns, pa.nulls(len(a), pa.int64()) if links is None else pa.array(links, pa.int64())], ["a", "b", "links"])

    for row in (batch.slice(k, 1) for batch in batches for k in range(len(batch))):
        sides, same = [], row["part_a"][0].as_py() == row["part_b"][0].as_py()
        cells = [row["cell_" + side][0].as_py() for side in "ab"]
        for side, home, other in zip("ab", cells, cells[::-1]):
            names = np.array(row["nodes_" + side][0].as_py(), object)
            copies, group = (np.frombuffer(row[c + side][0].as_buffer(), np.int64) for c in ("copies_", "group_"))
            vectors = np.frombuffer(row["vectors_" + side][0].as_buffer()).reshape(len(names), -1)
            near = vectors @ (pivots[home] - pivots[other]) <= _reach(pivots[home], pivots[other], cosine)
            sides.append((names[near], copies[near], names[group][near], vectors[near], group[near]))
        (names, copies, first, vectors, group), (other_names, other_copies, other_first, others, other_group) = sides
        links, other_links, joined = np.zeros(len(names), np.int64), np.zeros(len(other_names), np.int64), []
        for i, j in _links(vectors, others, cosine):
            if same:
                i, j = i[i != j], j[i != j]
            links += np.bincount(i, other_copies[j], len(names)).astype(np.int64)
            other_links += np.bincount(j, copies[i], len(other_names)).astype(np.int64)
            places = np.unique(group[i] << 32 | other_group[j], return_index=True)[1]
            joined.append((first[i[places]], other_first[j[places]]))
        yield result(names[links > 0], None, links[links > 0])
        if same:
            yield result(names[first != names], first[first != names], None)
        else:
            yield result(other_names[other_links > 0], None, other_links[other_links > 0])
            for a, b in joined:
                yield result(a, b, None)


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """`(id_col, n_links, component_id, kept)` for every row of `vectors`.

    Vectors are linked if their cosine, in double precision, is at least
    `cosine`.  `n_links` counts the other rows linked directly, copies too,
    and `component_id` is the least id that links lead to.  Vectors that are
    null, empty, all zero or hold a null or a number that isn't finite link
    with nothing.  A shorter vector counts as filled up with zeros.
    """
    rows = _unit_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")))
    nodes = materialize(rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")))
    count, longest = nodes.agg(F.count(F.lit(1)), F.max(F.length("vector"))).first()
    width = (longest or 8) // 8
    drawn = nodes.orderBy(F.xxhash64("node")).limit(min(PIVOTS, 1 + count // BLOCK)).select("vector").toArrow()
    pivots = _matrix(drawn["vector"].combine_chunks(), width) if count else np.zeros((1, width))

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = (_matrix(batch["vector"], width) @ pivots.T).argmax(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(home)], [*batch.schema.names, "cell"])

    def block(table: pa.Table) -> pa.Table:
        own, cell = _matrix(table["vector"], width), table["cell"][0].as_py()
        near, reach = own @ pivots.T, _reach(pivots[[cell]], pivots, cosine)
        reached = np.flatnonzero((near[:, [cell]] - near <= reach).any(axis=0))
        return pa.Table.from_pylist([{
            "part": table["part"][0].as_py(), "cell": cell, "reached": reached.tolist(), "nodes": table["node"].to_pylist(),
            "copies": table["copies"].to_numpy().tobytes(), "group": _groups(own, cosine).tobytes(), "vectors": own.tobytes()}])

    placed = nodes.drop("id").mapInArrow(homes, "node binary, copies long, vector binary, cell long")
    sizes = {cell: 1 + n // BLOCK for cell, n in placed.groupBy("cell").count().collect()}
    of = F.element_at(F.create_map(*(F.lit(int(x)) for pair in (sizes or {0: 1}).items() for x in pair)).cast("map<bigint,bigint>"), F.col("cell"))
    parts = min(PARTS, max(1, sum(sizes.values())))
    blocks = materialize(placed.withColumn("part", F.col("cell") * 2**32 + F.pmod(F.xxhash64("node"), of)).repartition(parts, "part").groupBy("part").applyInArrow(
        block, "part long, cell long, reached array<long>, nodes array<binary>, copies binary, group binary, vectors binary")).coalesce(parts)
    a, b = (blocks.select(*(F.col(c).alias(f"{c}_{side}") for c in blocks.columns)) for side in "ab")
    # Each task reads its blocks where they are stored, so nothing is shuffled.
    pairs = a.hint("shuffle_replicate_nl").join(
        b, (F.col("part_a") <= F.col("part_b")) & F.array_contains("reached_a", F.col("cell_b")) & F.array_contains("reached_b", F.col("cell_a")))
    found = materialize(pairs.drop("reached_a", "reached_b").mapInArrow(lambda batches: _compared(batches, pivots, cosine), "a binary, b binary, links long"))

    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    edges = found.where("b is not null").select(F.least("a", "b").alias("node"), F.greatest("a", "b").alias("key")).distinct()
    ends = edges.select("node").union(edges.select("key")).distinct()
    groups = connected_components(ends, edges.union(ends.select("node", "node"))).select("node", F.col("component_id").alias("group"))
    named = nodes.select("node", "id", "copies").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least = named.groupBy("group").agg(F.min("id").alias("component_id"))
    known = named.join(least, "group").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate `embeddings`."""
    return linked_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
