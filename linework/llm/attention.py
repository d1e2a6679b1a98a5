"""A causal self-attention language model whose values are counts of the corpus.

The model predicts the class of the next subword.  Each of the ``WINDOW`` places
before it offers a value: how often every class follows the subword found there,
at that distance, in all training texts.  The chance of a class is the mean of
these values, weighted by attention: the query is the latest subword, the keys
are the subwords at the places, and queries and keys are fitted to the texts.
Frequent subwords have a class of their own; the others share classes with
subwords about as frequent, and a subword's share in its class comes from counts.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np

#: How far back attention reaches.
WINDOW = 8
CLASSES, OWN_CLASSES = 1024, 896
#: Stands before a text's first end; attention leaves it out.
NOTHING = CLASSES
#: Subwords worked on at once, so that their attention stays in the processor's cache.
_CHUNK = 1 << 14
#: Taken off every count for classes not yet seen after a subword.
_DISCOUNT = 0.75
#: Parts trained on between changes of the weights, and the weight of their first values.
_TURN, _PRIOR = 8, 20


class AttentionModel:
    def __init__(self, ids: np.ndarray, size: int, end_id: int,
                 times: np.ndarray | None = None, steps: int = 2):
        """``ids`` occur in the training texts, ``times`` often each (or once), out of
        ``size`` ids.  The ``steps`` nearest places have values of their own; the
        others share theirs."""
        counts = np.bincount(ids, times, size) + 1.0
        order = np.argsort(-counts, kind="stable")
        self.end_id, self.steps = end_id, min(steps, WINDOW)
        self.class_of = np.empty(size, np.int32)
        self.class_of[order[:OWN_CLASSES]] = np.arange(min(OWN_CLASSES, size))
        rest = order[OWN_CLASSES:]
        if len(rest):
            share = (np.cumsum(counts[rest]) - counts[rest]) / counts[rest].sum()
            self.class_of[rest] = OWN_CLASSES + share * (CLASSES - OWN_CLASSES)
        total = np.bincount(self.class_of, counts, CLASSES)
        self.within = np.log10(counts / total[self.class_of])
        #: Overall chance of each class, to which attention can turn as well.
        self.overall = (total / total.sum()).astype(np.float32)
        self.values = np.zeros((0, 0), np.float32)
        # Rows: the overall chance, then the places by distance.
        self.keys = np.ones((WINDOW + 1, CLASSES + 1), np.float32)
        self.keys[1:3] = [[20], [5]]
        self.keys[1:, NOTHING] = 0
        self.queries = np.ones((WINDOW + 1, CLASSES + 1), np.float32)
        self._start = self.keys.copy(), self.queries.copy()
        #: Attention that keys and queries should have got, and what they got for a
        #: weight of one; sums over texts, so those of several copies can be added.
        self.fit = np.zeros((2, 2, WINDOW + 1, CLASSES + 1))
        self._trained = 0

    @property
    def shape(self) -> tuple[int, int, int]:
        """That of the counts from which the values come."""
        return self.table(WINDOW) + 1, CLASSES + 1, CLASSES

    def copy(self) -> AttentionModel:
        """A model with the same values, to be trained on its own."""
        own = copy.copy(self)
        own.keys, own.queries, own.fit = self.keys.copy(), self.queries.copy(), self.fit.copy()
        return own

    def table(self, distance: int) -> int:
        """Which values the place at this distance has."""
        return min(distance, self.steps + 1) - 1

    def classes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The classes of texts in a row, each after ``WINDOW`` places that hold
        nothing but an end, and the place of every id in that row."""
        at = np.arange(len(ids)) + np.repeat(np.arange(1, len(counts) + 1) * WINDOW, counts)
        row = np.full(len(ids) + len(counts) * WINDOW, NOTHING, np.int32)
        row[at] = self.class_of[ids]
        row[at[np.cumsum(counts) - counts] - 1] = self.class_of[self.end_id]
        return row, at

    def contexts(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        """Inputs and targets, part by part: the classes at the places before each
        place, the nearest last, and the class there; -1 where no id is."""
        row, at = self.classes(ids, counts)
        targets = np.full(len(row), -1, np.int32)
        targets[at] = row[at]
        for i in range(WINDOW, len(row), _CHUNK):
            part = targets[i:i + _CHUNK]
            yield (np.lib.stride_tricks.sliding_window_view(
                row[i - WINDOW:i + len(part) - 1], WINDOW), part)

    def count(self, ids: np.ndarray, counts: np.ndarray, found: np.ndarray) -> None:
        """Add to ``found`` how often each class follows each other one, by table,
        class and next class."""
        row, at = self.classes(ids, counts)
        after, before = row[at].astype(np.int64), row.astype(np.int64) * CLASSES
        for table in range(len(found)):
            pairs = [before[at - distance] + after for distance in range(1, WINDOW + 1)
                     if self.table(distance) == table]
            found[table] += np.bincount(np.concatenate(pairs), minlength=found[table].size
                                        ).reshape(found[table].shape)

    def set_values(self, found: np.ndarray) -> None:
        """Turn counts into chances; what is taken off goes to the overall chances."""
        kinds = (found > 0).sum(2, keepdims=True)
        values = np.maximum(found - _DISCOUNT, 0) + (_DISCOUNT * kinds + 5) * self.overall
        self.values = (values / (found.sum(2, keepdims=True) + 5)).astype(np.float32).reshape(
            len(found), -1)

    def _attend(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unscaled attention of every target to each place, and the value found there."""
        attention = np.empty((WINDOW + 1, len(targets)), np.float32)
        value = np.empty_like(attention)
        query = inputs[:, WINDOW - 1]
        self.queries[0].take(query, out=attention[0], mode="clip")
        self.overall.take(targets, out=value[0], mode="clip")
        for distance in range(1, WINDOW + 1):
            key = inputs[:, WINDOW - distance]
            self.keys[distance].take(key, out=attention[distance], mode="clip")
            attention[distance] *= self.queries[distance].take(query, mode="clip")
            self.values[self.table(distance)].take(key * np.int32(CLASSES) + targets,
                                                   out=value[distance], mode="clip")
        return attention, value

    def train(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Fit the keys or, every other time, the queries to some places.

        A place should get attention in proportion to what it adds to the target's
        chance.  Weights are the ratio of that to the attention which a weight of
        one would have got, summed over all places so far.
        """
        attention, value = self._attend(inputs, targets)
        attention *= (targets >= 0) / attention.sum(0)
        value *= attention
        value /= np.maximum(value.sum(0), 1e-30)
        side = self._trained % 2
        due, got = self.fit[side]
        weights = self.queries if side else self.keys
        for distance in range(side ^ 1, WINDOW + 1):
            seen = inputs[:, WINDOW - 1 if side else WINDOW - distance]
            due[distance] += np.bincount(seen, value[distance], CLASSES + 1)
            got[distance] += (np.bincount(seen, attention[distance], CLASSES + 1)
                              / np.maximum(weights[distance], 1e-9))
        self._trained += 1
        if self._trained % _TURN == 0:
            self.settle()

    def settle(self) -> None:
        """Set keys and queries to what the sums in ``fit`` ask for."""
        for weights, start, (due, got) in zip((self.keys, self.queries), self._start, self.fit):
            known = start > 0
            weights[known] = ((due + _PRIOR)[known]
                              / (got[known] + _PRIOR / start[known]))

    def log10_probabilities(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of every id, given those before it in its text."""
        found = []
        for inputs, targets in self.contexts(ids, counts):
            attention, value = self._attend(inputs, targets)
            total = attention.sum(0)
            attention *= value
            found.append((attention.sum(0) / total)[targets >= 0])
        return np.log10(np.concatenate(found)) + self.within[ids]
