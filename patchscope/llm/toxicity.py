"""Toxic documents, told by words that labelled toxic documents share; a few of them count however long the text is."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np

from patchscope.llm.logistic import chance, fit_logistic
from patchscope.llm.tokens import text_bytes, word_codes


def distinct_words(text: str | None) -> np.ndarray:
    """A sorted 32-bit code for each different word of a text, whatever its case and punctuation."""
    codes = word_codes(text_bytes(re.sub(r"[\W_]+", " ", (text or "").lower())))
    return np.unique((codes >> np.uint64(32)).astype(np.uint32))


def _log_odds(toxic: np.ndarray, other: np.ndarray, all_toxic: int, all_other: int) -> np.ndarray:
    """How strongly a word speaks for a toxic document: its log odds less two standard errors, none below 0."""
    odds = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((other + 0.5) / (all_other + 1))
    return np.maximum(odds - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5)), 0)


def _features(weights: np.ndarray, size: int) -> np.ndarray:
    """The three largest weights of a text's words, and the sum of all and the number of distinct words, both damped."""
    top = np.sort(np.concatenate([weights, np.zeros(3)]))[:-4:-1]
    return np.concatenate([top, np.log1p([weights.sum(), size])])


class ToxicWords(NamedTuple):
    """Telling words, sorted, with their weights, and the weights of a text's features."""

    codes: np.ndarray
    weights: np.ndarray
    model: np.ndarray

    def chance(self, words: np.ndarray) -> float:
        """The chance that a text with these distinct words is toxic."""
        at = np.searchsorted(self.codes, words)
        at[at == len(self.codes)] = 0
        return float(chance(_features(self.weights[at[self.codes[at] == words]], len(words)), self.model))


def learn_toxic_words(words: list[np.ndarray], toxic: np.ndarray) -> ToxicWords | None:
    """Learn from labelled documents, ``toxic`` being 1 or 0; None unless both classes have ten documents or more.

    Each document's features come from the word counts of all others, as they
    would for a text not seen before.
    """
    totals = [int((toxic == 1).sum()), int((toxic == 0).sum())]
    if min(totals) < 10:
        return None
    sizes = [len(w) for w in words]
    codes, places = np.unique(np.concatenate(words), return_inverse=True)
    inside = np.repeat(toxic == 1, sizes)
    counts = [np.bincount(places[inside == side], minlength=len(codes)) for side in (True, False)]
    others = {1: _log_odds(np.maximum(counts[0] - 1, 0), counts[1], totals[0] - 1, totals[1]),
              0: _log_odds(counts[0], np.maximum(counts[1] - 1, 0), totals[0], totals[1] - 1)}
    features = [_features(others[int(t)][p], len(p)) for t, p in zip(toxic, np.split(places, np.cumsum(sizes)[:-1]))]
    weights = _log_odds(*counts, *totals)
    telling = weights > 0
    if not telling.any():
        return None
    return ToxicWords(codes[telling], weights[telling], fit_logistic(np.stack(features), toxic.astype(float)))
