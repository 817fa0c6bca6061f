"""Packing documents into token windows of fixed length by the sum-of-squares rule.

A document longer than a window gives full windows and a remainder.  Each
remainder goes, as it comes, to the fill level that leaves the least sum of
squared counts of partly filled windows: levels that many windows share are
used up first, and levels that few windows have are kept.  A level array holds
those counts, so a step costs the same however many windows are open.

Every task packs the documents it reads, in runs of `run_tokens` tokens.  At
the end of a run, the windows still open are filled up from the emptiest ones,
so that a run has one padded window at most.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zlib
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tokenizer import encoder_of, read_vocabulary
from kerbside.llm.words import bounded

Piece = tuple[int, int, int]


class Packer:
    """Windows of `size` tokens, each a list of pieces `(document, start, length)`."""

    def __init__(self, size: int):
        self.size, self.counts = size, np.zeros(size + 1, np.int64)
        self.open: defaultdict[int, list[list[Piece]]] = defaultdict(list)

    def _level(self, length: int) -> int:
        """The fill level where a piece raises the sum of squares least; 0 opens a window.  Of equals, the fullest."""
        counts = self.counts
        after = 2 * counts[length:] + 1  # for each level, what one more window at level + length adds
        after[-1] = 0  # full windows don't count
        before = np.where(counts[: len(after)] > 0, 2 * counts[: len(after)] - 1, -(self.size**2))
        before[0] = 0
        change = after - before
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, document: int, length: int) -> Iterator[list[Piece]]:
        """Places a document and gives the windows that it fills."""
        start = 0
        while length - start >= self.size:
            yield [(document, start, self.size)]
            start += self.size
        if rest := length - start:
            level = self._level(rest)
            window = self.open[level].pop() if level else []
            self.counts[level] -= level > 0
            window.append((document, start, rest))
            if level + rest == self.size:
                yield window
            else:
                self.open[level + rest].append(window)
                self.counts[level + rest] += 1

    def close(self) -> Iterator[list[Piece]]:
        """Fills the open windows, fullest first, from the emptiest, and gives them all."""
        left = [window for level in sorted(self.open, reverse=True) for window in self.open[level]]
        while left:
            window, room = left[0], self.size - sum(n for _, _, n in left[0])
            left.pop(0)
            while room and left:
                document, start, length = left[-1].pop()
                taken = min(room, length)
                window.append((document, start, taken))
                room -= taken
                if taken < length:
                    left[-1].append((document, start + taken, length - taken))
                if not left[-1]:
                    left.pop()
            yield window
        self.open.clear()
        self.counts[:] = 0


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, size: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", run_tokens: int = 4_000_000, with_ids: bool = False) -> DataFrame:
    """One row for each piece: `(id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset)`, and `ids` if asked.

    A document is its text's ids and then `end_id`; null counts as empty and
    so has one id.  A sequence holds at most `size` ids, and each id lies in
    exactly one piece.  Repeated rows are packed as often as they occur.  An
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence", "offset", "ids"][: 8 if with_ids else 7]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, documents, held, sequence = encoder_of(shared.value), Packer(size), [], 0, 0

        def rows(windows) -> Iterator[tuple]:
            nonlocal sequence
            for window in windows:
                offset = 0
                for document, start, length in window:
                    own, ids = documents[document]
                    piece = ids[start : start + length].tobytes()
                    yield (own, start, length, zlib.crc32(piece), len(ids), sequence, offset, piece)[: len(names)]
                    offset += length
                sequence += 1

        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), types)], names)

        types = None
        for batch in bounded(batches):
            types = types or [batch["id"].type, *[pa.int64()] * 6, pa.binary()]
            found = []
            for own, ids in zip(batch["id"].to_pylist(), encoder.ids(batch["text"])):
                documents.append((own, np.append(ids, np.uint32(end_id)).astype("<u4")))
                held += len(ids) + 1
                found += rows(packer.add(len(documents) - 1, len(ids) + 1))
            if held >= run_tokens:
                found += rows(packer.close())
                documents.clear()
                held = 0
            if found:
                yield table(found)
        if documents and (found := list(rows(packer.close()))):
            yield table(found)

    pieces = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        packed, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, [id_type, *["long"] * 6, "binary"])))
    # A task numbers its own sequences; its partition's number above them makes them unique.
    number = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("sequence")
    return pieces.withColumn("sequence", number).withColumnRenamed("sequence", "sequence_id")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All `documents` in sequences of 2048 ids, with id 1 after each."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
