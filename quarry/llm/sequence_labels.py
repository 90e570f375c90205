"""A linear-chain conditional random field over word shapes.

A word is known by its shape and a few facts about its digits, so words never
seen in training are labelled like those that look the same. The chance of a
label depends on the word, on both neighbours and on the label before it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

LETTERS, DIGITS = re.compile(r"[^\W\d_]+"), re.compile("[0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of payment card numbers."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def form(word: str) -> str:
    """A word that has the same features: letters don't matter in longer words without digits."""
    return word if DIGITS.search(word) or sum(map(len, LETTERS.findall(word))) < 4 else LETTERS.sub("word", word)


def features(word: str) -> tuple[str, ...]:
    """What the model sees of a word; those of up to three letters are also seen as they are."""
    groups = DIGITS.findall(word)
    shape = DIGITS.sub(lambda found: str(min(len(found[0]), 9)), LETTERS.sub("w", word))
    count = sum(map(len, groups))
    short = not groups and sum(map(len, LETTERS.findall(word))) < 4
    return (f"shape {shape[:24]}", f"word {word.lower()[:24] if short else None}", f"digits {min(count, 20)}",
            f"at {min(word.count('@'), 2)}", f"dots {min(word.count('.'), 4)}",
            f"luhn {16 <= count <= 19 and passes_luhn(''.join(groups))}",
            f"octets {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}")


class ChainField:
    """Weights learned from sentences of words with a label for each; label 0 means none."""

    def __init__(self, sentences: Sequence[Sequence[str]], labels: Sequence[Sequence[int]], size: int,
                 rounds: int = 400, rate: float = 0.1, ridge: float = 0.02):
        names = {f for words in sentences for word in words for f in features(word)}
        self.size, self.index = size, {name: i for i, name in enumerate(sorted(names))}
        self.weights = np.zeros((3, len(names) + 1, size))  # of the word itself, the word before and the word after
        self.moves = np.zeros((size, size))  # a sentence begins and ends as if label 0 stood around it
        if not len(sentences):
            self.weights[0, -1, 0] = 1.0
            return
        longest = max(map(len, sentences))
        # sentences side by side; places beyond their ends have no features and count for nothing
        seen = np.zeros((3, len(sentences), longest, len(names) + 1))
        wanted = np.zeros((len(sentences), longest, size))
        for s, words in enumerate(sentences):
            for t, word in enumerate(words):
                wanted[s, t, labels[s][t]] = 1
                for role, place in ((0, t), (1, t + 1), (2, t - 1)):
                    if 0 <= place < len(words):
                        seen[role, s, place, [self.index[f] for f in features(word)]] = 1
        there = wanted.sum(axis=2, keepdims=True)
        wanted_moves = np.einsum("sti,stj->ij", wanted[:, :-1], wanted[:, 1:])
        wanted_moves[0] += wanted[:, 0].sum(axis=0)
        for found in labels:
            wanted_moves[found[-1], 0] += 1
        parameters = [self.weights, self.moves]
        means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        for step in range(1, rounds + 1):
            chances, moves = self.chances(np.einsum("rstf,rfk->stk", seen, self.weights, optimize=True), there)
            wrong = wanted - chances * there
            gradients = [np.einsum("rstf,stk->rfk", seen, wrong, optimize=True), wanted_moves - moves]
            for p, g, mean, square in zip(parameters, gradients, means, squares):
                g = g - ridge * p
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def chances(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each place, and the expected number of moves between labels."""
        def total(values: np.ndarray, axis: int) -> np.ndarray:
            top = values.max(axis=axis, keepdims=True)
            return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)

        length = scores.shape[1]
        ahead, behind = [scores[:, 0] + self.moves[0]], [np.zeros_like(scores[:, 0]) + self.moves[:, 0]]
        for t in range(1, length):
            ahead.append(np.where(there[:, t], total(ahead[-1][:, :, None] + self.moves, 1) + scores[:, t], ahead[-1]))
        for t in range(length - 1, 0, -1):
            behind.append(np.where(there[:, t], total(self.moves + (scores[:, t] + behind[-1])[:, None], 2), behind[-1]))
        behind.reverse()
        whole = total(ahead[-1] + behind[-1], 1)[:, None]
        moves = sum((np.exp(ahead[t - 1][:, :, None] + self.moves + (scores[:, t] + behind[t])[:, None] - whole[:, :, None])
                     * there[:, t, :, None]).sum(axis=0) for t in range(1, length))
        chances = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - whole[:, None])
        moves[0] += chances[:, 0].sum(axis=0)
        moves[:, 0] += chances[np.arange(len(scores)), there[:, :, 0].sum(axis=1).astype(int) - 1].sum(axis=0)
        return chances, moves

    def word_scores(self, word: str) -> np.ndarray:
        """Scores that a word gives to the labels of itself, of the word after it and of the word before it."""
        return self.weights[:, [*(self.index[f] for f in features(word) if f in self.index), -1]].sum(axis=1)

    def open_runs(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and length of each run of words that may have a label other than 0; all others have 0 for certain.

        In the likeliest path, words in a row that have other labels gain by
        them, or they would have 0. What a word gains with its moves has an
        upper bound; a word is open if a row around it has bounds that add up
        to a gain. Nothing is lost by this.
        """
        within, ends = self.moves[1:, 1:].max(), self.moves[0, 1:].max() + self.moves[1:, 0].max()
        moves = max(within - self.moves[0, 0], ends - 2 * self.moves[0, 0])
        total = np.concatenate(([0.0], np.cumsum((scores[:, 1:] - scores[:, :1]).max(axis=1) + moves)))
        highest_after = np.maximum.accumulate(total[:0:-1])[::-1]
        is_open = highest_after - np.minimum.accumulate(total[:-1]) >= -1e-6
        edges = np.flatnonzero(np.diff(is_open, prepend=False, append=False))
        return edges[::2], np.diff(edges)[::2]

    def decode(self, scores: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The likeliest labels of many runs at once, by the Viterbi algorithm.

        ``scores`` holds all words; each run has its first word and its length.
        Runs go side by side, the longest first, so those that still have words
        at a step are the first ones.
        """
        order = np.argsort(-length, kind="stable")
        first, length = first[order], length[order]
        steps = range(1, length[0] if len(length) else 0)
        going = np.searchsorted(-length, -np.arange(len(steps) + 1), side="left")
        best = scores[first] + self.moves[0]
        came = np.zeros(scores.shape, np.int8)
        for t in steps:
            n = going[t]
            reached = best[:n, :, None] + self.moves
            came[first[:n] + t] = reached.argmax(axis=1)
            best[:n] = reached.max(axis=1) + scores[first[:n] + t]
        labels = np.zeros(len(scores), np.int64)
        now = (best + self.moves[:, 0]).argmax(axis=1)
        labels[first + length - 1] = now
        for t in reversed(steps):
            n = going[t]
            now[:n] = came[first[:n] + t, now[:n]]
            labels[first[:n] + t - 1] = now[:n]
        return labels
