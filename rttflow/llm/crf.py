"""A linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rttflow.llm.words import SPACES

#: Limits between the classes of a word's number of digits.
DIGIT_STEPS = np.array([1, 2, 4, 5, 7, 10, 13, 16, 20])
SHAPES = (len(DIGIT_STEPS) + 1) * 2 * 4 * 2 * 2 * 4
#: The shape before the first and after the last word of a text.
OUTSIDE = SHAPES


def _marks(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_SPACE, _DIGIT, _DOT, _AT, _HYPHEN = map(_marks, (SPACES, "0123456789", ".", "@", "-"))
_LETTER = _marks("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | (np.arange(256) >= 128)
_FIRST = np.where(_DIGIT, 1, 0)
_FIRST[ord("+")], _FIRST[ord("(")] = 2, 3


def word_shapes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of UTF-8 texts: first byte, end byte, shape, and each text's first word.

    A shape joins the classes of the word's first character and numbers of
    digits and dots with whether it has letters, ``@`` and hyphens.
    """
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = edges[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.int32)

    def count(table: np.ndarray) -> np.ndarray:
        np.cumsum(table[data], out=sums[1:])
        return sums[ends] - sums[begins]

    shape = np.searchsorted(DIGIT_STEPS, count(_DIGIT), "right")
    for value, classes in (
        (count(_LETTER) > 0, 2),
        (np.minimum(count(_DOT), 3), 4),
        (count(_AT) > 0, 2),
        (count(_HYPHEN) > 0, 2),
        (_FIRST[data[begins]], 4),
    ):
        shape = shape * classes + value
    return begins, ends, shape, np.searchsorted(begins, edges)


@dataclass
class Field:
    """Weights of a word's own, previous and next shape (3 x shapes x labels) and of label pairs; label 0 is no entity."""

    shapes: np.ndarray
    pairs: np.ndarray

    def emissions(self, shape: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Score of each label for each word; ``first`` has the texts' first words."""
        before, after = np.full(len(shape), OUTSIDE), np.full(len(shape), OUTSIDE)
        before[1:], after[:-1] = shape[:-1], shape[1:]
        starts = first[:-1][first[:-1] < len(shape)]
        before[starts] = OUTSIDE
        after[starts[starts > 0] - 1] = OUTSIDE
        return self.shapes[0][shape] + self.shapes[1][before] + self.shapes[2][after]

    def decode(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best label sequence of each text (Viterbi).

        Where label 0 beats every other by more than neighbours could make up
        for, it is on the best path whatever they are. Such words cut the chain,
        and only the short runs between them are decoded, all runs at once.
        """
        pairs = self.pairs
        swing = max((pairs[:, [k]] - pairs[:, [0]]).max() + (pairs[k] - pairs[0]).max() for k in range(len(pairs)))
        open_ = scores[:, 0] - scores[:, 1:].max(axis=1) <= max(0.0, swing)
        labels = np.zeros(len(scores), dtype=np.int8)
        words = np.flatnonzero(open_)
        if not len(words):
            return labels
        new = np.ones(len(words), dtype=bool)
        new[1:] = np.diff(words) > 1
        new |= np.isin(words, first)
        runs = words[new]
        lengths = np.diff(np.append(np.flatnonzero(new), len(words)))
        order = np.argsort(-lengths, kind="stable")
        runs, lengths = runs[order], lengths[order]
        inner_start = ~np.isin(runs, first)
        inner_end = ~np.isin(runs + lengths, first)
        best = scores[runs] + inner_start[:, None] * pairs[0]
        back = []
        for t in range(1, int(lengths[0])):
            live = int(np.searchsorted(-lengths, -t, "left"))
            paths = best[:live, :, None] + pairs
            back.append(paths.argmax(axis=1).astype(np.int8))
            best[:live] = paths.max(axis=1) + scores[runs[:live] + t]
        label = (best + inner_end[:, None] * pairs[:, 0]).argmax(axis=1)
        for t in range(int(lengths[0]) - 1, -1, -1):
            live = int(np.searchsorted(-lengths, -t, "left"))
            labels[runs[:live] + t] = label[:live]
            if t:
                label[:live] = back[t - 1][np.arange(live), label[:live]]
        return labels


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], labels: int, rounds: int = 120, decay: float = 1e-3) -> Field:
    """Maximize the likelihood of (shapes, labels) sequences by gradient ascent with forward and backward sums."""
    field = Field(np.zeros((3, SHAPES + 1, labels)), np.zeros((labels, labels)))
    if not sequences:
        return field
    steps, rows = max(len(s) for s, _ in sequences), len(sequences)
    shape, truth, real = np.full((rows, steps + 2), OUTSIDE), np.zeros((rows, steps), int), np.zeros((rows, steps), bool)
    for i, (s, y) in enumerate(sequences):
        shape[i, 1 : len(s) + 1], truth[i, : len(y)], real[i, : len(y)] = s, y, True
    views = [shape[:, 1:-1], shape[:, :-2], shape[:, 2:]]
    target, linked = np.eye(labels)[truth] * real[..., None], real[:, 1:]
    seen = [np.full_like(field.shapes, 1e-8), np.full_like(field.pairs, 1e-8)]
    for _ in range(rounds):
        e = sum(field.shapes[k][v] for k, v in enumerate(views)) * real[..., None]
        trans = np.exp(field.pairs)
        scores = np.exp(e - e.max(axis=2, keepdims=True))
        ahead, behind = np.empty_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            a = (ahead[:, t - 1] @ trans) * scores[:, t]
            ahead[:, t] = a / a.sum(axis=1, keepdims=True)
        for t in range(steps - 2, -1, -1):
            b = np.where(real[:, t + 1, None], (behind[:, t + 1] * scores[:, t + 1]) @ trans.T, 1.0)
            behind[:, t] = b / b.sum(axis=1, keepdims=True)
        mass = ahead * behind
        error = target - mass / mass.sum(axis=2, keepdims=True) * real[..., None]
        both = ahead[:, :-1, :, None] * trans * (scores[:, 1:] * behind[:, 1:])[:, :, None, :]
        both = both / both.sum(axis=(2, 3), keepdims=True) * linked[..., None, None]
        step = np.zeros_like(field.shapes)
        for k, v in enumerate(views):
            np.add.at(step[k], v[real], error[real])
        counts = np.zeros_like(field.pairs)
        np.add.at(counts, (truth[:, :-1][linked], truth[:, 1:][linked]), 1)
        for p, s, g in ((field.shapes, seen[0], step), (field.pairs, seen[1], counts - both.sum(axis=(0, 1)))):
            g = g / rows - decay * p
            s += g * g
            p += 0.3 * g / np.sqrt(s)
    return field
