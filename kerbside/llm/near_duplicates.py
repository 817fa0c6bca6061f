"""Near-duplicate documents by MinHash signatures, posted and joined by coordinate.

Every document's set of word shingles gets a signature: for each of
`coordinates` hash functions, the least hash over the set.  Two sets of
similarity s agree in a coordinate with probability s, so pairs that agree in
few coordinates are no candidates.  The join works on postings, one for each
coordinate with its value and that of the next coordinate.  Two values
together rarely agree by chance, however many documents there are:

* Documents with equal sets are one node from the start.
* A pair must share `postings` postings.  If a node's postings are ordered from
  rare to frequent, any such pair therefore meets within the first
  `coordinates - postings + 1` of either (its prefix).  Postings that nobody
  shares use up the prefix without making pairs, so most documents drop out
  here, and the long postings of passages that many documents share are
  skipped.
* In the postings that remain, nodes first meet two hubs of each posting.
  Groups of copies grow together that way with a number of pairs in proportion
  to their size.
* Postings whose nodes are still in different groups need a closer look.  Their
  nodes are posted once more, under the rarest shingles of their full sets, of
  which similar sets must share one.  They too meet hubs first, then all nodes
  of other groups.  A copy that is edited too much to belong to its group
  differs from it in just those shingles, so it meets few others.
* Candidates are counted over whole signatures, and pairs above the threshold
  are confirmed on the full shingle sets.

With the defaults, a pair of similarity 0.8 falls below one of the thresholds
about six times in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.words import Remembered, as_bytes, bounded, remembered_hashes, runs, word_hashes
from kerbside.session import materialize

#: Counters for how common shingles are: 1 MB, sent to every task.
COUNTERS = 1 << 18
#: Bits that mark the texts to be compared: 8 MB, sent to every task.
MARKS = 1 << 26
#: Rows of two names that are sent to every task instead of shuffled: about 10 MB.
SENT_ROWS = 100_000


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[start : start + 4096] * factors[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sets(texts: list[bytes], words: int, known: Remembered) -> Iterator[tuple[bytes | None, np.ndarray]]:
    """Each text's set of shingles after a name for the set, which is null if the set is empty."""
    for hashes in word_hashes(texts, known):
        shingles = np.unique(runs(hashes, words))
        yield xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None, shingles


def signatures_of(docs: DataFrame, words: int, coordinates: int) -> DataFrame:
    """`(id, n_shingles, node, signature)` for every row of `(id, text)`; `node` names the set of shingles."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, coordinates, np.uint64) * np.uint64(2) + np.uint64(1)
    id_type = docs.schema["id"].dataType.simpleString()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered_hashes(100_000)
        for batch in bounded(batches):
            nodes, sets = zip(*_sets(as_bytes(batch["text"]), words, known))
            signatures = [_signature(s, factors) if len(s) else None for s in sets]
            yield pa.record_batch(
                [batch["id"], pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.binary()), pa.array(signatures, pa.list_(pa.int32()))],
                ["id", "n_shingles", "node", "signature"])

    return docs.select("id", "text").mapInArrow(signed, f"id {id_type}, n_shingles long, node binary, signature array<int>")


def texts_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """`(node, packed)`: a compressed text for each of `nodes`.

    A bitmap of fixed size tells tasks which texts can't be asked for, so that
    those aren't shuffled; the join after it is exact.
    """
    place = F.conv(F.hex(F.substring("node", 1, 4)), 16, 10).cast("long") % MARKS + 1
    marks = dict(nodes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect())
    shared = docs.sparkSession.sparkContext.broadcast({bucket: bytes(bits) for bucket, bits in marks.items()})

    def asked(node: bytes | None) -> bool:
        if node is None:
            return False
        bucket, bit = divmod(int.from_bytes(node[:4], "big") % MARKS, 8 * 4096)
        return bucket + 1 in shared.value and bool(shared.value[bucket + 1][bit >> 3] >> (bit & 7) & 1)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, compressor = remembered_hashes(100_000), zstandard.ZstdCompressor()
        for batch in bounded(batches):
            texts = as_bytes(batch["text"])
            found = {node: compressor.compress(text) for text, (node, _) in zip(texts, _sets(texts, words, known)) if asked(node)}
            yield pa.record_batch([pa.array(found, pa.binary()), pa.array(found.values(), pa.binary())], ["node", "packed"])

    texts = docs.select("text").mapInArrow(packed, "node binary, packed binary").dropDuplicates(["node"])
    return texts.join(nodes.select("node"), "node", "left_semi")


def _prefixes(nodes: DataFrame, least: int) -> DataFrame:
    """`(key, node, met)`: the postings of each node's prefix that others share, and how often the node meets others."""
    following = F.concat(F.slice("signature", 2, F.size("signature")), F.slice("signature", 1, 1))
    postings = (nodes.select("node", F.posexplode(F.arrays_zip(F.col("signature").alias("value"), following.alias("next"))).alias("at", "values"))
                .select("node", F.xxhash64("at", "values").alias("key")))
    frequent = postings.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    own = Window.partitionBy("node")
    return (postings.join(frequent, "key")
            .withColumn("shared", F.count(F.lit(1)).over(own))
            .where(F.col("shared") >= least)
            .withColumn("met", F.sum("length").over(own))
            .withColumn("place", F.row_number().over(own.orderBy("length", "key")))
            .where(F.col("place") <= F.col("shared") - least + 1)
            .select("key", "node", "met"))


def _hub_pairs(prefixes: DataFrame) -> DataFrame:
    """Each node with the hub that it shares most postings with: once of those in the middle of groups, once of any."""
    hubs = prefixes.groupBy("key").agg(
        F.max_by("node", F.struct("met", "node")).alias("middle"), F.min_by("node", F.xxhash64("node")).alias("any"),
    ).select("key", F.expr("stack(2, 0, middle, 1, any) as (way, hub)"))
    return (prefixes.join(hubs, "key").where("node <> hub")
            .groupBy("node", "way", "hub").agg(F.count(F.lit(1)).alias("shared"))
            .groupBy("node", "way").agg(F.max_by("hub", F.struct("shared", "hub")).alias("hub"))
            .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())


def _mixed(postings: DataFrame) -> DataFrame:
    """`(key, main)`: the postings that hold more than one group, and the group with most nodes there."""
    return (postings.groupBy("key", "group").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("key").agg(F.max_by("group", F.struct("size", "group")).alias("main"), F.count(F.lit(1)).alias("n_groups"))
            .where("n_groups > 1").drop("n_groups"))


def _unpacked_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[list[bytes], list[np.ndarray]]]:
    """Nodes and their sets of shingles, some at a time."""
    known, unpack = remembered_hashes(100_000), zstandard.ZstdDecompressor().decompress
    for batch in bounded(batches, "packed", 500_000):
        yield as_bytes(batch["node"]), [s for _, s in _sets([unpack(p) for p in as_bytes(batch["packed"])], words, known)]


def _common(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a shingle, added up over the shingles that share a counter."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for _, sets in _unpacked_sets(batches, words):
            totals += np.bincount((np.concatenate(sets) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        places = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(places), pa.array(totals[places])], ["place", "total"])

    found = texts.mapInArrow(counted, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    common = np.zeros(COUNTERS, np.uint32)
    common[found["place"].to_numpy()] = np.minimum(found["total"].to_numpy(), np.iinfo(np.uint32).max)
    return common


def _rarest_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """`(key, node, place, n_shingles)`: so many of each node's shingles, from the rarest, that similar sets share one.

    The order is the same for all texts, which is all that this needs; that
    rare ones come first only keeps the postings short.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_common(texts, words))

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sets in _unpacked_sets(batches, words):
            keys = [s[np.lexsort((s, shared.value[s % np.uint64(COUNTERS)]))[: len(s) + 1 + -len(s) * percent // 100]] for s in sets]
            lengths = [len(k) for k in keys]
            yield pa.record_batch(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(nodes, pa.binary()).take(pa.array(np.repeat(np.arange(len(nodes)), lengths))),
                 pa.array(np.concatenate([np.arange(n) for n in lengths])), pa.array(np.repeat([len(s) for s in sets], lengths))],
                ["key", "node", "place", "n_shingles"])

    return texts.select("node", "packed").mapInArrow(posted, "key long, node binary, place long, n_shingles long")


def _grouped(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings with each node's group; a node without links is its own."""
    return postings.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))


def _unclear(prefixes: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of nodes that share a posting with a node of another group."""
    placed = _grouped(prefixes, groups)
    return texts.join(placed.join(_mixed(placed), "key").select("node").distinct(), "node", "left_semi")


def _pairs_apart(rarest: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different groups that share one of their rarest shingles and may be similar enough."""
    placed = _grouped(rarest, groups)
    mixed = placed.join(_mixed(placed), "key")
    apart = mixed.where(F.col("group") != F.col("main")).select(
        "key", *(F.col(c).alias(f"other_{c}") for c in ("node", "group", "place", "n_shingles")))
    # What two sets can share at most if this is the first shingle that they share.
    most = F.least(F.col("n_shingles") - F.col("place"), F.col("other_n_shingles") - F.col("other_place"))
    return (mixed.join(apart, "key")
            .where((F.col("group") != F.col("other_group"))
                   & (most * (100 + percent) >= (F.col("n_shingles") + F.col("other_n_shingles")) * percent))
            .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct())


def _confirmed(pairs: DataFrame, signatures: DataFrame, texts: DataFrame, words: int, agreeing: int, percent: int) -> DataFrame:
    """The pairs whose signatures agree often enough and whose full sets are similar enough."""
    side = lambda table, at: table.select(*(F.col(c).alias(at if c == "node" else f"{at}_{c}") for c in table.columns))
    agreed = F.aggregate(F.zip_with("a_signature", "b_signature", lambda x, y: (x == y).cast("int")),
                         F.lit(0), lambda total, same: total + same)
    likely = (pairs.join(side(signatures, "a"), "a").join(side(signatures, "b"), "b")
              .where(agreed >= agreeing).select("a", "b"))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered_hashes(100_000)
        unpack = zstandard.ZstdDecompressor().decompress
        sets = Remembered(lambda packed: next(_sets([unpack(packed)], words, known))[1], limit=100)
        for batch in batches:
            keep = []
            for a, b in zip(as_bytes(batch["a_packed"]), as_bytes(batch["b_packed"])):
                sets.trim()
                a, b = sets[a], sets[b]
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (likely.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
            .mapInArrow(similar, "a binary, b binary").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          similarity: float = 0.8, coordinates: int = 64, agreeing: int = 36, postings: int = 17) -> DataFrame:
    """`(id_col, n_shingles, component_id, kept)` for every row of `docs`.

    Documents are linked if their sets of `words`-word shingles have a Jaccard
    similarity of at least `similarity` (compared in whole per cent), and
    `component_id` is the least id that links lead to.  `kept` marks the
    document with that id.  A text with fewer words has its whole sequence as
    its one shingle.  Null, empty and blank texts have none, link with nothing
    and stay.  Repeated rows each give a row; a null id never is a component's
    least unless all are null, and then it counts as kept.  Other columns of
    `docs` are not read.
    """
    percent = round(100 * similarity)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = materialize(signatures_of(docs, words, coordinates))
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    prefixes = materialize(_prefixes(nodes, postings))
    signatures = materialize(nodes.join(prefixes.select("node").distinct(), "node", "left_semi"))
    texts = materialize(texts_of(docs, signatures, words))
    confirmed = lambda pairs: materialize(_confirmed(pairs, signatures, texts, words, agreeing, percent))

    alone = signatures.select("node", F.col("node").alias("group"))
    groups = _joined(alone, confirmed(_hub_pairs(prefixes)))
    rarest = materialize(_rarest_shingles(materialize(_unclear(prefixes, groups, texts)), words, percent))
    # A node with few shingles rarer than a posting's is in the middle of its group.
    central = rarest.join(_mixed(_grouped(rarest, groups)), "key").select("key", "node", (-F.col("place")).alias("met"))
    for pairs in (lambda: _hub_pairs(central), lambda: _pairs_apart(rarest, groups, percent)):
        groups = _joined(groups, confirmed(pairs()))
    least = (rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id")).join(groups, "node", "left")
             .withColumn("group", F.coalesce("group", "node")))
    named = least.join(least.groupBy("group").agg(F.min("id").alias("component_id")), "group").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))


def _sent(table: DataFrame) -> DataFrame:
    """A written table for a join: sent to every task if it has few rows, shuffled otherwise."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def _between(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links that lead from one group to another, as links of the groups."""
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group")), end)
    return (links.where("a_group <> b_group")
            .select(F.least("a_group", "b_group").alias("a"), F.greatest("a_group", "b_group").alias("b")).distinct())


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`(node, group)` once `links` have joined some of the groups; a group is named after one of its nodes.

    In every round each group joins the least one beside it, and the links that
    still lead from one to another are the next round's.  Names are hashes, so
    each round leaves but a fraction of the groups, whatever the links look like.
    """
    if links.isEmpty():
        return groups
    links = materialize(_between(links, _sent(groups)))
    while not links.isEmpty():
        ends = links.union(links.select("b", "a")).toDF("node", "beside")
        moved = materialize(ends.groupBy("node").agg(F.min("beside").alias("beside")).select("node", F.least("node", "beside").alias("group")))
        moved = _sent(moved)
        groups = (groups.join(moved.toDF("group", "new"), "group", "left")
                  .select("node", F.coalesce("new", "group").alias("group")))
        links = materialize(_between(links, moved))
    return materialize(groups)


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate `documents` by two-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=2)
