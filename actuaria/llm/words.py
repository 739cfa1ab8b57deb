"""Words of whole texts, their character grams, and sums of per-word scores over texts.

Both text models here are sums over a text's words. A word is therefore scored once and
remembered, and the new words of many texts are scored together as numpy arrays.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np

SPACE = 0x20
PIECE_CHARS = 1 << 18
#: Words that are scored at once; the arrays of their characters take about 100 times as many bytes each.
BATCH_WORDS = 40_000
_words = re.compile(r"\S{1,64}").findall


def words_of(text: str) -> list[str]:
    """The words between white space; a longer run than 64 characters is cut into words of 64."""
    return _words(text)


def pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about 250,000 characters, cut at spaces where there are any."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = text.rfind(" ", start + PIECE_CHARS // 2, start + PIECE_CHARS)
        cut = cut if cut >= 0 else start + PIECE_CHARS
        yield text[start:cut]
        start = cut
    yield text[start:]


def char_grams(words: Sequence[str], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The four characters that end at each character of each word, and the word each belongs to.

    A gram packs four code points, 16 bits each, the last one lowest. Spaces stand for what lies
    before a word and for its end, so a gram never reaches into another word. ``keep``: by code
    point, which characters take part; words with none have no grams.
    """
    chars = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), "<u4")
    if keep is not None:
        chars = chars[keep[chars] | (chars == SPACE)]
    gap = chars == SPACE
    word = np.cumsum(gap) - 1 - gap
    before = [chars]
    for back in (1, 2, 3):
        shifted = np.full(len(chars), SPACE, chars.dtype)
        shifted[back:] = chars[:-back]
        before.append(shifted if back == 1 else np.where(before[-1] == SPACE, SPACE, shifted))
    gram = np.zeros(len(chars), np.uint64)
    for back in (3, 2, 1, 0):
        gram = (gram << np.uint64(16)) | (before[back] & 0xFFFF).astype(np.uint64)
    real = ~(gap & (before[1] == SPACE))
    return gram[real], word[real]


class WordSums:
    """Sums over texts of what ``score`` gives for each word: an array of (words, width).

    With ``again``, that word counts in place of any word that repeats the one before it.
    """

    def __init__(self, score: Callable[[list[str]], np.ndarray], width: int, again: str | None = None, remember: int = 300_000):
        self.score, self.width, self.again, self.remember = score, width, again, remember
        self.row: dict[str, int] = {}
        self.scores = np.zeros((0, width), np.float32)

    def _rows(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.row))
        if new:
            if len(self.row) + len(new) > self.remember:
                self.row, self.scores = {}, self.scores[:0]
                new = list(set(words))
            start = len(self.row)
            if start + len(new) > len(self.scores):
                grown = np.zeros((max(start + len(new), 2 * len(self.scores), 1 << 14), self.width), np.float32)
                grown[:start] = self.scores[:start]
                self.scores = grown
            self.scores[start:start + len(new)] = self.score(new)
            self.row.update(zip(new, range(start, start + len(new))))
        return np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))

    def _add(self, sums: np.ndarray, words: list[str], owners: list[int], counts: list[int]) -> None:
        rows, text = self._rows(words if self.again is None else [*words, self.again]), np.repeat(owners, counts)
        if self.again is not None:
            rows, again = rows[:-1], rows[-1]
            repeated = 1 + np.flatnonzero((rows[1:] == rows[:-1]) & (text[1:] == text[:-1]))
            rows[repeated] = again
        for i in range(self.width):
            sums[:, i] += np.bincount(text, self.scores[rows, i], len(sums))

    def of(self, texts: Sequence[str | None]) -> np.ndarray:
        """(texts, width); zero for null and for texts without words."""
        sums = np.zeros((len(texts), self.width))
        words, owners, counts = [], [], []
        for i, text in enumerate(texts):
            for piece in pieces(text or ""):
                found = words_of(piece)
                words += found
                owners.append(i)
                counts.append(len(found))
                if len(words) > BATCH_WORDS:
                    self._add(sums, words, owners, counts)
                    words, owners, counts = [], [], []
        if words:
            self._add(sums, words, owners, counts)
        return sums
