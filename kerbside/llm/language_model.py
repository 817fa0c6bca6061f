"""Log-probabilities of texts under a two-word model kept in log-frequency Bloom filters.

The model interpolates how often a word follows the word before it with how
often it occurs at all.  Word counts are exact.  Counts of word pairs are kept
as levels (1, 2-3, 4-7, ...) in Bloom filters: a pair of level n is added n
times, each time with its level, and a reader probes level after level until
one is missing.  A filter never loses a pair, and takes an unseen one for a
pair seen once with a chance of about one in 2000.  What all words gain by that
is expected, and set aside in each word's share, so that the probabilities of
the next word add up to no more than 1 on average.

Neither the model nor the texts have to fit into one task.  Texts are dealt to
batches, and words and pairs to segments by their hashes.  A batch sends each
segment the words and pairs that it holds, once each, with how often they occur
in training.  The segment adds them up, builds its part of the model and
answers each batch.  Then the batch scores its texts.  So the work, and what is
moved, grow with the corpus, and no task holds more than a batch or a segment.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import MIX, Remembered, as_bytes, remembered_hashes, word_hashes

#: Stands for the end of a text, and as a word before the first for its start.
END = np.uint64(0x5DEECE66D)
PROBES, BITS_PER_KEY = 11, 16
#: Chance that a filter takes an unseen pair, or a seen one at its next level, for a member.
FALSE_HITS = (1 - math.exp(-PROBES / BITS_PER_KEY)) ** PROBES
#: Bytes of text for each segment and for each batch; a row counts as some bytes more than its text.
SEGMENT_TEXT, BATCH_TEXT, ROW = 8_000_000, 16_000_000, 16


def _tokens(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's words with the end, and what comes before each."""
    return np.append(hashes, END), np.insert(hashes, 0, END)


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (before * MIX ^ words) * MIX
    return mixed ^ mixed >> np.uint64(32)


def _segment(words: np.ndarray, segments: int) -> np.ndarray:
    """Segments are ranges of hashes, so segments in order hold words in order."""
    return ((words >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _starts(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes for pairs at a level begin, and their steps."""
    first = (pairs ^ np.uint64(level)) * MIX
    return first, (first >> np.uint64(29)) * MIX | np.uint64(1)


def _places(probes: np.ndarray, size: int) -> np.ndarray:
    return ((probes >> np.uint64(16)) % np.uint64(size)).astype(np.int64)


def _filter(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    levels = np.frexp(counts.astype(float))[1]
    bits = np.zeros(max(64, -(-int(levels.sum()) * BITS_PER_KEY // 8) * 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        probes, step = _starts(pairs[levels >= level], level)
        for _ in range(PROBES):
            bits[_places(probes, len(bits))] = True
            probes = probes + step
    return bits


def _levels(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The level of each pair as a filter has it, 0 for a pair that it doesn't hold."""
    levels, alive, level = np.zeros(len(pairs), np.uint8), np.arange(len(pairs)), 1
    while len(alive):
        probes, step = _starts(pairs[alive], level)
        for _ in range(PROBES):
            there = bits[_places(probes, len(bits))]
            alive, step = alive[there], step[there]
            probes = probes[there] + step
        levels[alive] = level
        level += 1
    return levels


def _arrays(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), kind) for value in column]


def _tokenised(table: pa.Table, known: Remembered) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of a batch, the pairs that they end, and how many tokens each text has."""
    texts = [_tokens(hashes) for hashes in word_hashes(as_bytes(table["text"]), known)]
    tokens, before = (np.concatenate(part) for part in zip(*texts))
    return tokens, _pairs(before, tokens), np.array([len(own) for own, _ in texts])


def _ask(segments: int):
    """What a batch asks each segment: its words and pairs, in order, with how often they occur in training."""
    known = remembered_hashes()

    def ask(table: pa.Table) -> pa.Table:
        tokens, pairs, lengths = _tokenised(table, known)
        training = np.repeat(~table["held_out"].to_numpy(), lengths)
        columns = {"segment": pa.array(range(segments), pa.int64()), "batch": pa.array([table["batch"][0].as_py()] * segments, pa.int64())}
        for name, keys in (("words", tokens), ("pairs", pairs)):
            found, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at[training], minlength=len(found)).astype(np.uint32)
            ends = np.searchsorted(_segment(found, segments), np.arange(segments + 1))
            for column, values in ((name, found), (name + "_seen", counts)):
                columns[column] = pa.array([values[i:j].tobytes() for i, j in zip(ends, ends[1:])], pa.binary())
        return pa.table(columns)

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """A segment's answers: the counts of each batch's words, and the levels of its pairs."""
    answers = {"batch": table["batch"]}
    for name in ("words", "pairs"):
        asked = _arrays(table[name], np.uint64)
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(at, np.concatenate(_arrays(table[name + "_seen"], np.uint32)), len(keys)).astype(np.int64)
        if name == "words":
            answers |= {"segment": table["segment"], "n_tokens": pa.array([int(counts.sum())] * len(asked), pa.int64()),
                        "n_words": pa.array([int((counts > 0).sum())] * len(asked), pa.int64())}
        else:
            counts = _levels(_filter(keys[counts > 0], counts[counts > 0]), keys)
        own = np.split(counts[at], np.cumsum([len(a) for a in asked])[:-1])
        answers[name] = pa.array([a.tobytes() for a in own], pa.binary())
    return pa.table(answers).select(["batch", "segment", "n_tokens", "n_words", "words", "pairs"])


def _score(weight: float, names: list[str]):
    """The scores of a batch's texts, from what all segments answered."""
    known = remembered_hashes()

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("segment")
        total, distinct = (sum(answers[c].to_pylist()) for c in ("n_tokens", "n_words"))
        tokens, pairs, lengths = _tokenised(table, known)
        first = np.cumsum(lengths) - lengths
        words, at = np.unique(tokens, return_inverse=True)
        of_words = np.concatenate(_arrays(answers["words"], np.int64))
        counts = of_words[at]
        contexts = np.roll(counts, 1)
        contexts[first] = of_words[np.searchsorted(words, END)]
        levels = np.concatenate(_arrays(answers["pairs"], np.uint8))[np.unique(pairs, return_inverse=True)[1]]
        followed = np.where(levels > 0, 2.0 ** (levels - 1.0), 0)
        alone = (counts + 1) / (total + distinct + 1)
        share = followed / np.maximum(contexts * (1 + FALSE_HITS) + FALSE_HITS * distinct, 1)
        mixed = np.where(contexts > 0, weight * np.minimum(share, 1) + (1 - weight) * alone, alone)
        sums = [np.add.reduceat(values, first) for values in ((counts > 0).astype(np.int64), np.log10(alone), np.log10(mixed))]
        columns = [lengths.astype(np.int64), sums[0], np.full(len(lengths), total, np.int64), *sums[1:]]
        return pa.table([table["id"], table["held_out"], *map(pa.array, columns)], names)

    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                weight: float = 0.2, broadcast_bytes: int = 256_000_000) -> DataFrame:
    """`(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)` for every row of `docs`.

    The model learns from the rows where `held_out` is not true.  A text's
    tokens are its words and one end; null counts as empty.  `base_score` is
    the sum of log10((c + 1) / (N + V + 1)) over the tokens: c is how often a
    token occurs in the N training tokens, V how many distinct ones there are.
    `score` mixes each token's probability, (c + 1) / (N + V + 1), with the share
    of the previous word's occurrences that it follows, by `weight`; after a
    word not seen in training the first stands alone.  Texts may be of any length.  `n_known` counts tokens with c > 0.
    Repeated rows are scored and learned from as often as they occur.  With
    nothing to learn from, N and V are 0.  The model isn't broadcast, so
    `broadcast_bytes` has no effect; it is still taken from callers that set it.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    length = F.coalesce(F.octet_length("text"), F.lit(0)) + ROW
    size, training = docs.agg(F.sum(length), F.sum(F.when(~F.col("held_out"), length))).first()
    segments, batches = 1 + (training or 0) // SEGMENT_TEXT, 1 + (size or 0) // BATCH_TEXT
    # Both uses of the dealt texts are grouped alike, so Spark moves the texts once.
    dealt = docs.withColumn("batch", F.pmod(F.xxhash64("id", "text"), F.lit(batches))).groupBy("batch")
    answers = (dealt.applyInArrow(_ask(segments), "segment long, batch long, words binary, words_seen binary, pairs binary, pairs_seen binary")
               .groupBy("segment").applyInArrow(_answer, "batch long, segment long, n_tokens long, n_words long, words binary, pairs binary"))
    id_type = docs.schema["id"].dataType.simpleString()
    return dealt.cogroup(answers.groupBy("batch")).applyInArrow(
        _score(weight, [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]),
        f"{id_col} {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Scores of all `documents`, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
