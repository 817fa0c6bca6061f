"""Periodic runs of words: stretches that repeat the same few words over and over.

The states of a text's suffix automaton form a tree by their suffix links.  A
link-cut access for each word recolours the path from the state of all words so
far to the root.  The segments of the path that change colour tell where its
suffixes occurred last: two ends of one suffix that lie no further apart than
the suffix is long make a square, and squares extend to runs.

Most words of prose stand in no run.  In a run, every word after the first
period has stood within a period before, so only stretches of such words, with
the words just before them, need an automaton.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import as_bytes, bounded


class _Automaton:
    """Suffix automaton of a sequence of numbers: `length` and `link` of each state, and the state of each prefix.

    State 1 is the start, and 0 stands for none.  Most states lead to one other
    only, which two arrays hold; a state with more has a dictionary.
    """

    def __init__(self, values: list[int]):
        size = 2 * len(values) + 2
        self.length, self.link, self.prefixes = array("i", bytes(4 * size)), array("i", bytes(4 * size)), []
        length, link, value_of, target_of, more = self.length, self.link, array("i", [-1]) * size, array("i", bytes(4 * size)), {}

        def follow(state: int, value: int) -> int:
            return target_of[state] if value_of[state] == value else more[state].get(value, 0) if state in more else 0

        def lead(state: int, value: int, target: int) -> None:
            if value_of[state] in (value, -1):
                value_of[state], target_of[state] = value, target
            else:
                more.setdefault(state, {})[value] = target

        last, states = 1, 2
        for value in values:
            new, states = states, states + 1
            length[new], state = length[last] + 1, last
            while state and not (old := follow(state, value)):
                lead(state, value, new)
                state = link[state]
            if not state:
                link[new] = 1
            elif length[old] == length[state] + 1:
                link[new] = old
            else:
                copy, states = states, states + 1
                length[copy], link[copy] = length[state] + 1, link[old]
                value_of[copy], target_of[copy] = value_of[old], target_of[old]
                if old in more:
                    more[copy] = dict(more[old])
                while state and follow(state, value) == old:
                    lead(state, value, copy)
                    state = link[state]
                link[old] = link[new] = copy
            last = new
            self.prefixes.append(new)


class _Paths:
    """Link-cut tree over suffix links whose preferred paths carry the end of their last access, kept at each splay root."""

    def __init__(self, link: array):
        self.parent, self.left, self.right = array("i", link), array("i", bytes(4 * len(link))), array("i", bytes(4 * len(link)))
        self.end = array("i", [-1]) * len(link)

    def _splay(self, node: int) -> None:
        parent, left, right, end = self.parent, self.left, self.right, self.end
        while (up := parent[node]) and (left[up] == node or right[up] == node):
            top = parent[up]
            inner = top and (left[top] == up or right[top] == up)
            order = (up, node) if inner and (left[top] == up) == (left[up] == node) else (node, node)
            for turned in order if inner else (node,):
                low = parent[turned]
                high = parent[low]
                if left[low] == turned:
                    child = left[low] = right[turned]
                    right[turned] = low
                else:
                    child = right[low] = left[turned]
                    left[turned] = low
                if child:
                    parent[child] = low
                parent[low], parent[turned] = turned, high
                if high and left[high] == low:
                    left[high] = turned
                elif high and right[high] == low:
                    right[high] = turned
                else:
                    end[turned] = end[low]

    def access(self, node: int, now: int) -> Iterator[tuple[int, int]]:
        """Recolour the path from `node` to the root with `now`; yields each segment's deepest node and former end."""
        parent, right, end, below, start = self.parent, self.right, self.end, 0, node
        while node:
            self._splay(node)
            yield node, end[node]
            if right[node]:
                end[right[node]] = end[node]
            right[node], below, node = below, node, parent[node]
        end[below] = now
        self._splay(start)


def sequence_runs(values: list[int], copies: int, shortest: int) -> list[tuple[int, int, int]]:
    """`(start, length, period)` of each maximal run of at least `shortest` values and `copies` (2 or more) periods."""
    automaton, found, known = _Automaton(values), [], {}
    paths = _Paths(automaton.link)
    for now, state in enumerate(automaton.prefixes):
        for node, before in paths.access(state, now):
            period, length = now - before, automaton.length[node]
            if before < 0 or length + period < max(shortest, copies * period) or known.get(period, -1) >= now:
                continue
            stop = now + 1
            while stop < len(values) and values[stop] == values[stop - period]:
                stop += 1
            known[period], start = stop - 1, now - length - period + 1
            found.append((start, stop - start, period))
    return found


def _repetitive(values: np.ndarray, copies: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    """`(begin, first, stop)` of stretches that may hold runs; every run that ends at `first` or later starts at `begin` or later."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    back = np.full(len(values), len(values))
    back[order[1:][same]] = np.diff(order)[same]
    likely, size = back < len(values), np.full(len(values), len(values))
    # Each round is a condition that runs meet, so it may end early.
    for _ in range(50):
        edges = np.flatnonzero(np.diff(likely, prepend=False, append=False))
        sizes = edges[1::2] - edges[::2]
        size[likely] = np.repeat(sizes, sizes)
        fits = likely & (back * (copies - 1) <= size) & (size + size // (copies - 1) >= shortest)
        if fits.sum() == likely.sum():
            break
        likely = fits
    edges = np.flatnonzero(np.diff(likely, prepend=False, append=False)).tolist()
    for first, stop in zip(edges[::2], edges[1::2]):
        yield max(0, first - (stop - first) // (copies - 1)), first, stop


def text_runs(words: list[bytes], copies: int, shortest: int) -> list[tuple[int, int, int]]:
    """The runs of `words` by start, then period."""
    if len(words) < shortest:
        return []
    numbers = defaultdict(count().__next__)
    values = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    if len(numbers) < 2**16:
        values = values.astype(np.uint16)
    found = []
    for begin, first, stop in _repetitive(values, copies, shortest):
        runs = sequence_runs(values[begin:stop].tolist(), copies, shortest)
        found += [(begin + start, length, period) for start, length, period in runs if begin + start + length > first]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", copies: int = 4, shortest: int = 6) -> DataFrame:
    """`(id_col, runs, collapsed)` for every row of `texts`.

    Words are separated by spaces and the ASCII control characters tab to
    carriage return, and are equal if they are the same, capitals included.  A
    run is a stretch of words with smallest period q (words q apart are equal),
    of at least `copies` times q and `shortest` words, that no neighbouring word
    extends.  `runs` lists start (a word's number from 0), length and period of
    each, by start, then period.  `collapsed` is the text without the words that
    a run holds after its first period, joined by single spaces.

    Null and empty texts have no runs and an empty `collapsed`.  Texts may be of
    any length; memory grows with the longest.  Each row counts by itself, also
    where ids or texts repeat, other columns are ignored, and an empty table
    gives an empty one.
    """
    id_type = texts.schema[id_col].dataType.simpleString()
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            runs, kept = [], []
            for text in as_bytes(batch["text"]):
                words = text.split()
                runs.append(text_runs(words, copies, shortest))
                if runs[-1]:
                    stays = np.ones(len(words), bool)
                    for start, length, period in runs[-1]:
                        stays[start + period : start + length] = False
                    words = [words[k] for k in np.flatnonzero(stays)]
                kept.append(b" ".join(words))
            listed = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
            yield pa.record_batch([batch["id"], pa.array(listed, run_type), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    given = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = given.mapInArrow(collapse, f"id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of :func:`collapse_runs`, to compare results by.

    `n_runs`; `start`, `length`, `period` and `exponent_milli` (thousandths of
    length / period, rounded down) of the run with the greatest length / period,
    of equal ones the first by start, then period, or nulls without runs; and
    SHA-256 digests of the list of runs and of the collapsed text.
    """
    def order(a, b):
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(more != 0, F.signum(more).cast("int")).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(
            F.signum(a["period"] - b["period"]).cast("int"))

    most = F.when(F.size("runs") > 0, F.element_at(F.array_sort("runs", order), 1))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.withColumn("_most", most).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), *(F.col(f"_most.{name}").alias(name) for name in ("start", "length", "period")),
        F.floor(F.expr("1000 * _most.length div _most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
