"""Hard negatives for contrastive training: rows of another label that score close to an anchor's own kind.

Vectors are packed by sort-tile-recursive into R-trees.  A minimum bounding box
gives an interval for the inner product with an anchor, coordinate by
coordinate.  A best-first queue opens the most promising box next and leaves
out boxes outside the score window or strictly below the worst row kept.

Rows lie in slabs along one coordinate, and slabs in blocks that fit into a
task; each block has a tree of its own.  An anchor first asks the slab that
promises most.  What it finds there tells which other slabs are worth asking.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import materialize

#: Components of a block's vectors, rows of a leaf, boxes of an inner node, slabs at most, and rows that place the slabs.
BLOCK, LEAF, FAN, SLABS, SAMPLE = 2**20, 128, 16, 1024, 20_000
QUERY = "anchor_id long, positive_id long, positive_score long, label long, vector binary, same boolean, least double, most double, reached double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, width).astype(float)


def _scaled(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Whole numbers; shorter vectors are filled up with zeros."""
    out, sizes = np.zeros((len(column), width)), column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(out * scale), -(2**31), 2**31 - 1).astype(np.int32)


def _tiles(keys: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """`rows` in packing order: slabs by the first key, slabs of those by the next, and so on, each of whole leaves."""
    rows = rows[np.argsort(keys[0][rows], kind="stable")]
    leaves = -(-len(rows) // LEAF)
    if len(keys) == 1 or leaves < 2:
        return rows
    step = -(-leaves // round(leaves ** (1 / len(keys)) + 0.5)) * LEAF
    return np.concatenate([_tiles(keys[1:], rows[k : k + step]) for k in range(0, len(rows), step)])


class Tree:
    """One block's rows under minimum bounding boxes; the label is one more coordinate of the boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        widest = np.argsort(-vectors.std(axis=0), kind="stable")[:3]
        order = _tiles([labels, *vectors[:, widest].T], np.arange(len(ids)))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        box, step, self.levels = (self.vectors, self.vectors, self.labels, self.labels), LEAF, []
        while not self.levels or len(box[0]) > 1:
            cuts = np.arange(0, len(box[0]), step)
            box = tuple(best.reduceat(side, cuts) for best, side in zip((np.minimum, np.maximum) * 2, box))
            self.levels.append(box)
            step = FAN

    def best(self, query: np.ndarray, label: int, same: bool, least: float, most: float, reached: float, own: int, count: int) -> list:
        """The first `count` rows with scores from `least` to `most`, as `(score, -id)`; none below `reached`."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        found, queue, bar = [], [(-np.inf, len(self.levels), 0)], max(least, reached)
        while queue and -queue[0][0] >= bar:
            _, level, node = heapq.heappop(queue)
            if level:
                low, high, first, last = (side[node * FAN : node * FAN + FAN] for side in self.levels[level - 1])
                upper = np.minimum(high @ up + low @ down, most)
                fits = (upper >= bar) & (low @ up + high @ down <= most)
                fits &= (first <= label) & (label <= last) if same else (first != last) | (first != label)
                for child in np.flatnonzero(fits).tolist():
                    heapq.heappush(queue, (-upper[child], level - 1, node * FAN + child))
                continue
            rows = slice(node * LEAF, node * LEAF + LEAF)
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            hits = np.flatnonzero((scores >= bar) & (scores <= most) & ((self.labels[rows] == label) == same) & (ids != own))
            for k in hits[np.lexsort((ids[hits], -scores[hits]))[:count]]:
                item = (scores[k], -int(ids[k]))
                if len(found) < count:
                    heapq.heappush(found, item)
                else:
                    heapq.heappushpop(found, item)
            if len(found) == count:
                bar = max(bar, found[0][0])
        return found


def _answers(batches: Iterator[pa.RecordBatch], width: int, count: int) -> Iterator[pa.RecordBatch]:
    """What each query finds in its block; a block's rows come before its queries."""
    part, rows, tree = None, [], None
    for batch in batches:
        turns = batch["part"].to_numpy() * 2 + batch["same"].is_valid().to_numpy(zero_copy_only=False)
        cuts = [*np.flatnonzero(np.append(True, turns[1:] != turns[:-1])), len(turns)]
        for start, stop in zip(cuts, cuts[1:]):
            piece = batch.slice(start, stop - start)
            if turns[start] // 2 != part:
                part, rows, tree = turns[start] // 2, [], None
            if turns[start] % 2 == 0:
                rows.append(piece)
                continue
            if rows:
                table = pa.Table.from_batches(rows).combine_chunks()
                ids, labels, vectors = table["anchor_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], width)
                once = np.unique(np.column_stack([ids, labels]), axis=0, return_index=True)[1]
                rows, tree = [], Tree(ids[once], labels[once], vectors[once])
            if tree is None:
                continue
            asked = zip(_matrix(piece["vector"], width), *(piece[c].to_pylist() for c in ("label", "same", "least", "most", "reached", "anchor_id")))
            found = [tree.best(*query, count) for query in asked]
            which = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            hits = [hit for f in found for hit in f]
            yield pa.record_batch([*(piece[c].take(which) for c in ("anchor_id", "positive_id", "positive_score")),
                                   pa.array([-i for _, i in hits], pa.int64()), pa.array([int(s) for s, _ in hits], pa.int64())],
                                  ["anchor_id", "positive_id", "positive_score", "id", "score"])


class _Index:
    """Rows in slabs and blocks, with the box of each slab."""

    def __init__(self, rows: DataFrame, scale: int):
        count, longest = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
        width = self.width = max(1, longest or 0)
        sample = _scaled(rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks(), width, scale)
        slabs = min(SLABS, 1 + count * self.width // BLOCK)
        axis = int(sample.std(axis=0).argmax()) if len(sample) else 0
        cuts = np.unique(np.quantile(sample[:, axis], np.arange(1, slabs) / slabs)) if len(sample) else np.zeros(0)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _scaled(batch["vector"], width, scale)
                slab = np.searchsorted(cuts, vectors[:, axis], side="right")
                yield pa.record_batch([batch["id"], batch["label"], pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(slab, pa.int64()), batch["anchor"]],
                                      ["id", "label", "vector", "slab", "anchor"])

        def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = {}
            for batch in batches:
                low, high, slab = _matrix(batch["low"], width), _matrix(batch["high"], width), batch["slab"].to_numpy()
                for s in np.unique(slab):
                    sides = low[slab == s].min(axis=0), high[slab == s].max(axis=0)
                    known[s] = (np.minimum(known[s][0], sides[0]), np.maximum(known[s][1], sides[1])) if s in known else sides
            yield pa.record_batch([pa.array(list(known), pa.int64()), *(pa.array([v[k].astype(np.int32).tobytes() for v in known.values()], pa.binary()) for k in (0, 1))],
                                  ["slab", "low", "high"])

        self.rows = materialize(rows.mapInArrow(place, "id long, label long, vector binary, slab long, anchor boolean"))
        sides = self.rows.select("slab", F.col("vector").alias("low"), F.col("vector").alias("high")).mapInArrow(boxes, "slab long, low binary, high binary")
        found = sides.repartition("slab").mapInArrow(boxes, "slab long, low binary, high binary").orderBy("slab").toArrow()
        self.slabs, self.low, self.high = found["slab"].to_numpy(), _matrix(found["low"], self.width), _matrix(found["high"], self.width)
        if not count:
            self.slabs, self.low, self.high = np.zeros(1, np.int64), np.zeros((1, self.width)), np.zeros((1, self.width))
        self.blocks = {s: 1 + n * self.width // BLOCK for s, n in self.rows.groupBy("slab").count().collect()} or {0: 1}

    def _ask(self, queries: DataFrame, count: int, others: bool) -> DataFrame:
        """Answers of the slab that promises most, or of all others whose box reaches into a query's window."""
        blocks = F.create_map(*(F.lit(int(x)) for pair in self.blocks.items() for x in pair)).cast("map<bigint,bigint>")
        slabs, lows, highs, width = self.slabs, self.low.T, self.high.T, self.width

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _matrix(batch["vector"], width)
                up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
                least, most, reached = (batch[c].to_numpy()[:, None] for c in ("least", "most", "reached"))
                upper = np.minimum(up @ highs + down @ lows, most)
                fits = (upper >= least) & (up @ lows + down @ highs <= most)
                first = np.arange(len(slabs)) == np.where(fits, upper, -np.inf).argmax(axis=1)[:, None]
                fits &= (upper >= reached) & ~first if others else first
                yield pa.record_batch([*batch.columns, pa.array([slabs[f] for f in fits], pa.list_(pa.int64()))], [*batch.schema.names, "slabs"])

        def part(block: Column) -> Column:
            return (F.col("slab") * 2**32 + block).alias("part")

        columns = [c.split()[0] for c in QUERY.split(", ")]
        asked = queries.select(columns).mapInArrow(choose, f"{QUERY}, slabs array<long>").withColumn("slab", F.explode("slabs"))
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.element_at(blocks, F.col("slab")) - 1))).select(part(F.col("block")), *columns)
        rows = self.rows.select(part(F.pmod(F.xxhash64("id"), F.element_at(blocks, F.col("slab")))), F.col("id").alias("anchor_id"), "label", "vector")
        return (asked.unionByName(rows, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("same").isNotNull())
                .mapInArrow(lambda batches: _answers(batches, width, count), "anchor_id long, positive_id long, positive_score long, id long, score long"))

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """The first `count` rows of each query with their `rank`: higher scores first, then smaller ids."""
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")

        def first(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

        found = materialize(first(self._ask(queries, count, others=False)))
        if len(self.slabs) < 2:
            return found
        full = found.where(F.col("rank") == count).select("anchor_id", F.col("positive_id").alias("_positive"), F.col("score").cast("double").alias("_reached"))
        known = queries.join(full.withColumnRenamed("anchor_id", "_anchor"), (F.col("anchor_id") == F.col("_anchor")) & F.col("positive_id").eqNullSafe(F.col("_positive")), "left")
        known = known.withColumn("reached", F.coalesce("_reached", "reached"))
        return materialize(first(found.drop("rank").union(self._ask(known, count, others=True))))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`.

    A score is the inner product of two vectors whose components x have become
    floor(scale * x).  Higher scores come first, of equal ones the smaller id.
    The positives of an anchor (a row for which `anchors` holds) are its first
    `positives` other rows of the same label.  Its negatives for a positive are
    the first `negatives` rows of other labels that score from `window[0]` to
    `window[1]` percent of the positive's score; `rank` counts them from 1.

    Ids and labels are whole numbers.  Rows with a null id or label, a null
    vector, or a null or non-finite component take no part.  Shorter vectors
    count as filled up with zeros, repeated rows as one, and other columns are
    ignored.  An anchor without positives or negatives has no rows, and neither
    has an empty table.  Components are limited to 32 bits after scaling, and
    scores are exact up to 2**53.
    """
    value = F.col(vector_col).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), value.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    index = _Index(rows, scale)
    endless = F.lit(float("inf"))
    asking = index.rows.where("anchor").select(F.col("id").alias("anchor_id"), "label", "vector").distinct()
    near = index.search(asking.select("*", F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score"), F.lit(True).alias("same"),
                                      (-endless).alias("least"), endless.alias("most"), (-endless).alias("reached")), positives)
    low, high = (F.col("score") * percent for percent in window)
    pairs = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                        F.ceil(low / 100).cast("double").alias("least"), F.floor(high / 100).cast("double").alias("most"))
    found = index.search(asking.join(pairs, "anchor_id").where("least <= most").select("*", F.lit(False).alias("same"), (-endless).alias("reached")), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
