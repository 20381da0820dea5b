"""An index of a text of word ids that finds all phrases up to a length by extending intervals.

The text is a row of word ids, with ``BREAK`` between pieces that phrases must
not cross.  One half of the index sorts the places of the text by the words
that follow, the other half by the words before, read backwards; each keeps
only the word on the far side of every place, in that order (the
Burrows-Wheeler transform).  All occurrences of a phrase are one interval in
either half.  Extending a phrase by a word narrows both intervals at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

BREAK = 0


def stable_order(key: np.ndarray, limit: int) -> np.ndarray:
    """Places of ``key``, whose values lie below ``limit``, in ascending order of value, then of place."""
    n = len(key)
    if limit * n < 2**63:  # Sorting numbers is many times faster than sorting places by them.
        return np.sort(key.astype(np.int64) * n + np.arange(n)) % max(n, 1)
    return np.argsort(key, kind="stable")


class Half:
    """Places of ``text`` sorted by their next ``depth`` words; extends phrases by the word before."""

    def __init__(self, text: np.ndarray, n_words: int, depth: int):
        order, limit, rank = stable_order(text, n_words), n_words, text.astype(np.int64)
        for step in range(1, depth):
            key = rank * n_words + np.roll(text, -step)
            order = stable_order(key, limit * n_words)
            key = key[order]
            rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
            limit = len(text)
        self.order = order.astype(np.int32)
        self.first = text[self.order]
        # Where the place before each sorted place stands in the same order: places keep their order per word.
        self.previous = np.empty(len(text), np.int32)
        self.previous[stable_order(text[self.order - 1], n_words)] = np.arange(len(text), dtype=np.int32)

    def extend(self, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All extensions of the phrases with these intervals by one word before, ``BREAK`` included.

        Returns the phrase extended, the new word, and the new intervals'
        starts and sizes, in ascending order of word and old interval.
        """
        which = np.repeat(np.arange(len(at), dtype=np.int32), size)
        places = np.arange(len(which)) + np.repeat(at - (np.cumsum(size) - size), size)
        owner = np.full(len(self.order), -1, np.int32)
        owner[self.previous[places]] = which
        hits = np.flatnonzero(owner >= 0)
        owner, word = owner[hits], self.first[hits]
        start = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])])[: len(hits)])
        return owner[start], word[start], hits[start], np.diff(np.append(start, len(hits)))


@dataclass
class Phrases:
    """Phrases of one length: their intervals in both halves, how often they occur, and one place where they do."""

    length: int
    forward: np.ndarray
    backward: np.ndarray
    count: np.ndarray
    place: np.ndarray

    def pick(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.length, self.forward[keep], self.backward[keep], self.count[keep], self.place[keep])


class WordIndex:
    """Both halves over one text, each built when first used; phrases up to ``depth`` words can be found."""

    def __init__(self, text: np.ndarray, n_words: int, depth: int):
        self.text, self.n_words, self.depth = text, n_words, depth

    @cached_property
    def forward(self) -> Half:
        return Half(self.text, self.n_words, self.depth)

    @cached_property
    def backward(self) -> Half:
        return Half(self.text[::-1].copy(), self.n_words, self.depth)

    def words(self) -> Phrases:
        """All single words of the text."""
        count = np.bincount(self.text, minlength=self.n_words)
        start = np.cumsum(count) - count  # equal in both halves
        place = np.zeros(self.n_words, np.int64)
        place[self.text] = np.arange(len(self.text))
        word = np.flatnonzero(count[1:]) + 1
        return Phrases(1, start[word], start[word], count[word], place[word])

    def extend(self, phrases: Phrases, before: bool) -> Phrases:
        """All phrases that are one word longer, by a word before or by a word after."""
        half = self.forward if before else self.backward
        own, other = (phrases.forward, phrases.backward) if before else (phrases.backward, phrases.forward)
        length = phrases.length + 1
        parent, word, start, count = half.extend(own, phrases.count)
        # In the other half, a phrase's interval is cut by the new word in ascending order.
        order = stable_order(parent, len(own))
        cut = np.empty(len(order), np.int64)
        cut[order] = np.cumsum(count[order]) - count[order]
        cut += (other - (np.cumsum(phrases.count) - phrases.count))[parent]
        place = half.order[start].astype(np.int64)
        if before:
            longer = Phrases(length, start, cut, count, place)
        else:  # The other half reads the text backwards, from a phrase's last word.
            longer = Phrases(length, cut, start, count, len(self.text) - place - length)
        return longer.pick(word != BREAK)
