"""Token ids of texts under a vocabulary file of the tokenizers library, encoded piece by piece.

Tokenizers that split at white space give a piece between two spaces the same
ids wherever it stands, so each task encodes a piece once and remembers it.
Texts where that need not hold (white space beside a space) are encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: The piece between others that are encoded as one text.
MARK = "|"


class PieceEncoder:
    """Ids of texts, without special tokens added, cut or padded; special strings inside texts are the library's matter.

    Pieces are remembered in two halves of `limit` each.  When the recent one
    is full it becomes the older one, whose pieces move back as they are met.
    """

    def __init__(self, vocabulary: bytes, limit: int = 250_000):
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.limit, self.mark = limit, self._encode([" " + MARK])[0]
        self.tails = self._tails()

    def _tails(self) -> str:
        """Punctuation whose ids don't depend on the word that it follows: none, unless the tokenizer cuts there."""
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str("é.") if normalizer else "é."
        if not cutter or len(parts := cutter.pre_tokenize_str(text)) < 2 or parts[-1][0] != ".":
            return ""
        special = {str(token.content)[-1:] for token in self.tokenizer.get_added_tokens_decoder().values()}
        return "".join(c for c in ".,;:!?*&#$%" if c not in special)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces that follow a space: encoded as one text with marks between them, which costs less than one by one."""
        text = "".join(f" {piece} {MARK}" for piece in pieces)
        if len(self.mark) == 4 and text.count(MARK) == len(pieces):
            ids = self._encode([text])[0]
            ends = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.mark, "<u4"))
            if len(ends) == len(pieces):
                ends = (4 * ends).tolist()
                return [ids[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]
        return self._encode([" " + piece for piece in pieces])

    def _learn(self, pieces: list[str]) -> None:
        """Remembers those pieces that neither begin nor end with white space."""
        known, older = self.recent, self.older
        known.update((p, older[p]) for p in pieces if p in older)
        new = [p for p in pieces if p not in older]
        first = [p for p in new if p[-1:] == " " and p[:-1] and p[:-1] == p.strip()]
        known.update(zip(first, self._encode([p[:-1] for p in first])))

        words = {p: p.rstrip(self.tails) for p in new if p and p == p.strip()}
        # Only after these letters is it certain that a tail stands apart.
        words = {p: word if word and word[-1] <= "ÿ" and word[-1].isalpha() else p for p, word in words.items()}
        missing = [word for word in set(words.values()) if word not in known]
        marked = [word for word in missing if MARK in word]
        known.update(zip(marked, self._encode([" " + word for word in marked])))
        missing = [word for word in missing if MARK not in word] if marked else missing
        known.update(zip(missing, self._encode_pieces(missing)))
        tails = list({p[len(word):] for p, word in words.items()})
        ids = dict(zip(tails, self._encode(tails)))
        known.update([(p, known[word] + ids[p[len(word):]]) for p, word in words.items() if len(p) > len(word)])

    def _known(self, pieces: list[str]) -> list[bytes | None]:
        if len(self.recent) > self.limit:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, pieces))
        if None in found:
            self._learn([p for p, ids in zip(pieces, found) if ids is None])
            found = list(map(self.recent.get, pieces))
        return found

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in its order; null counts as empty."""
        if not len(texts):
            return
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        bounds, words = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        codes, pieces = words.indices.to_numpy().copy(), words.dictionary.to_pylist()
        # A first piece has no space before it, so it's remembered apart.
        firsts = [pieces[code] + " " for code in codes[bounds[:-1]].tolist()]
        codes[bounds[:-1]] = np.arange(len(pieces), len(pieces) + len(firsts))
        found = self._known(pieces + firsts)

        whole = np.logical_or.reduceat(np.array([ids is None for ids in found])[codes], bounds[:-1])
        lengths = np.array([len(ids or b"") // 4 for ids in found])
        starts, counts = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.insert(np.cumsum(counts), 0, 0)
        places = np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(filter(None, found)), "<u4")[places]
        for k, (start, end) in enumerate(zip(ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist())):
            yield np.frombuffer(self._encode([texts[k].as_py()])[0], "<u4") if whole[k] else ids[start:end]


@lru_cache(maxsize=1)
def encoder_of(vocabulary: bytes) -> PieceEncoder:
    """The encoder that this process keeps from task to task."""
    return PieceEncoder(vocabulary)


def read_vocabulary(path: str) -> bytes:
    """The file's content, to be sent to the tasks; vocabulary files hold a few MB."""
    with open(path, "rb") as file:
        return file.read()
