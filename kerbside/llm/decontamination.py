"""Documents that hold passages of a benchmark, found with spaced seeds.

A seed is a run of words of which a fixed mask looks at some and ignores the
others, so it still matches where ignored words were replaced.  Seeds of every
document are looked up among those of the benchmark's items.  Around each hit,
document and item are compared word by word, and a stretch that is long and
similar enough is a leak.  Items too short for that are looked up as runs of words.

The benchmark is the stated set: every document meets all of it.  It is sent
to the tasks in blocks of bounded size, each in a pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import MIX, Remembered, as_bytes, bounded, runs, word_hashes

#: Words of a seed that count (1) and that may differ (0).  However the replaced words lie,
#: one of the two fits into every stretch of 12 words or more of which 80% are equal.
MASKS = ("111011", "11111")
#: Bytes of benchmark text sent to the tasks at once.
BLOCK_TEXT = 16_000_000


def _plain_hash(word: bytes) -> int:
    """The hash of a word's letters and digits; 0 if it has none."""
    plain = "".join(c for c in word.decode("utf-8", "replace").casefold() if c.isalnum())
    return xxhash.xxh3_64_intdigest(plain) if plain else 0


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    count = max(0, len(words) - len(mask) + 1)
    mixed = np.full(count, len(mask), np.uint64)
    for k in (k for k, counts in enumerate(mask) if counts == "1"):
        mixed = (mixed ^ words[k : k + count]) * MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed


class Benchmark:
    """The seeds of some items, and the comparison of a text with the items that it shares seeds with."""

    def __init__(self, items: list[tuple], least_words: int, percent: int, least_run: int):
        known = Remembered(_plain_hash)
        self.ids = [item for item, _ in items]
        self.words = [w[w != 0] for w in word_hashes([(text or "").encode() for _, text in items], known)]
        self.least_words, self.percent = least_words, percent
        self.whole: dict[bytes, list[int]] = {}
        short: dict[int, dict[int, list[int]]] = {}
        self.seeds = []
        for k, words in enumerate(self.words):
            if least_run <= len(words) < least_words:
                short.setdefault(len(words), {}).setdefault(int(runs(words, len(words))[0]), []).append(k)
            elif 0 < len(words) < least_words:
                self.whole.setdefault(words.tobytes(), []).append(k)
        self.short = [(length, np.array(sorted(own), np.uint64), own) for length, own in short.items()]
        for mask in MASKS:
            own = [_seeds(w, mask) if len(w) >= least_words else w[:0] for w in self.words]
            seeds = np.concatenate(own) if own else np.array([], np.uint64)
            item = np.repeat(np.arange(len(own)), [len(s) for s in own])
            at = np.concatenate([np.arange(len(s)) for s in own]) if own else item
            order = np.argsort(seeds, kind="stable")
            self.seeds.append((mask, seeds[order], item[order], at[order]))

    def leaks(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """`(item, start, length, same)`: the best stretch with each item that leaks into the text."""
        for k in self.whole.get(words.tobytes(), ()) if len(words) < self.least_words else ():
            yield k, 0, len(words), len(words)
        for length, known, short in self.short:
            own = runs(words, length) if len(words) >= length else words[:0]
            at = np.flatnonzero(np.isin(own, known))
            held, first = np.unique(own[at], return_index=True)
            yield from ((k, start, length, length) for run, start in zip(held.tolist(), at[first].tolist()) for k in short[run])
        lines = set()
        for mask, seeds, item, at in self.seeds:
            own = _seeds(words, mask)
            first = np.searchsorted(seeds, own)
            hits = np.flatnonzero(seeds[np.minimum(first, len(seeds) - 1)] == own) if len(seeds) else ()
            for hit in hits:
                last = np.searchsorted(seeds, own[hit], side="right")
                lines.update(zip(item[first[hit] : last].tolist(), (hit - at[first[hit] : last]).tolist()))
        best: dict[int, tuple[int, int, int]] = {}
        for k, shift in sorted(lines):
            start, length, same = self._stretch(words, self.words[k], shift)
            if same > best.get(k, (0, 0, 0))[2]:
                best[k] = start, length, same
        yield from ((k, *found) for k, found in best.items())

    def _stretch(self, words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
        """The long and similar enough stretch with most equal words between the text, moved by `shift`, and the item."""
        start, stop = max(0, shift), min(len(words), shift + len(item))
        same = words[start:stop] == item[start - shift : stop - shift]
        if 100 * np.count_nonzero(same) < self.percent * self.least_words:
            return start, 0, 0
        # A stretch is similar enough if this total is no less at its end than at its beginning.
        total = np.insert(np.cumsum(np.where(same, 100 - self.percent, -self.percent)), 0, 0)
        begins = np.searchsorted(-np.minimum.accumulate(total), -total)
        equal = np.insert(np.cumsum(same), 0, 0)
        equal = np.where(np.arange(len(total)) - begins >= self.least_words, equal - equal[begins], 0)
        end = int(np.argmax(equal))
        if not equal[end]:
            return start, 0, 0
        begin = int(begins[end])
        while end - begin > self.least_words and not same[begin]:
            begin += 1
        while end - begin > self.least_words and not same[end - 1]:
            end -= 1
        return start + begin, end - begin, int(equal.max())


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", least_words: int = 12, similarity: float = 0.8, least_run: int = 5) -> DataFrame:
    """`(id_col, item_col, start, length, same_words)` for every document and item that leaks into it.

    A leak is a stretch of at least `least_words` words of which at least
    `similarity` are equal, replaced words counting as different.  Case and
    punctuation don't count.  An item with fewer words leaks where all of them
    stand in a row.  Runs of fewer than `least_run` words are common phrases
    that texts share by chance, so such an item leaks only into a text that is
    equal to it.  Of several stretches with one item, the one with most
    equal words counts, then the first, without differing words at its ends
    where it is long enough without them.  Null and empty texts neither leak nor
    are leaked into; repeated rows each give their rows.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_TEXT
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, item_type = docs.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    spark, percent = docs.sparkSession, round(100 * similarity)

    def against(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(sorted(map(tuple, rows), key=str))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, own = Remembered(_plain_hash), Benchmark(shared.value, least_words, percent, max(1, least_run))
            for batch in bounded(batches):
                leaks = [(row, own.ids[k], *place) for row, words in enumerate(word_hashes(as_bytes(batch["text"]), known))
                         for k, *place in own.leaks(words[words != 0])]
                if leaks:
                    at, item, *places = zip(*leaks)
                    yield pa.record_batch([batch["id"].take(pa.array(at)), pa.array(item), *(pa.array(p, pa.int64()) for p in places)],
                                          [id_col, item_col, "start", "length", "same_words"])

        return docs.mapInArrow(found, f"`{id_col}` {id_type}, `{item_col}` {item_type}, start long, length long, same_words long")

    return reduce(DataFrame.union, map(against, range(blocks)))


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Passages of `benchmark` in all `documents`."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
