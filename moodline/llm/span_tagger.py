"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters of a window are read from both sides at once; their hidden states give
a score for every tag, and learned transitions decide on the best sequence.  A
span's first character has the tag ``2 * kind + 1``, its others ``2 * kind + 2``,
and all other characters have 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters that are told apart: ASCII, other letters and signs, and the space beyond a text's ends.
OTHER, OUTSIDE = 128, 129
SYMBOLS = 130

NEVER = -1e4


def character_ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.minimum(codes, OTHER).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def _allowed(tags: int) -> np.ndarray:
    """0 for transitions that can be, ``NEVER`` for going on with a span that has not begun."""
    out = np.zeros((tags + 1, tags), dtype=np.float32)
    for to in range(2, tags, 2):
        out[:, to] = NEVER
        out[[to - 1, to], to] = 0
    return out


@dataclass
class Tagger:
    """Weights of both directions (first axis), of the tag scores, and of transitions (last row: from a window's start)."""

    read: np.ndarray  # 2, symbols, 4 * hidden: what each character adds to the gates
    keep: np.ndarray  # 2, hidden, 4 * hidden
    score: np.ndarray  # 2 * hidden + 1, tags
    follow: np.ndarray  # tags + 1, tags

    @classmethod
    def new(cls, kinds: int, hidden: int = 24, seed: int = 7) -> Tagger:
        rng, tags = np.random.default_rng(seed), 2 * kinds + 1
        read = rng.normal(0, 0.3, (2, SYMBOLS, 4 * hidden))
        read[:, :, hidden : 2 * hidden] += 1  # remember at first
        keep = rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden))
        parts = read, keep, rng.normal(0, 0.2, (2 * hidden + 1, tags)), np.zeros((tags + 1, tags))
        return cls(*(p.astype(np.float32) for p in parts))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.read, self.keep, self.score, self.follow

    def _states(self, ids: np.ndarray, record: list | None = None) -> np.ndarray:
        """Hidden states of ``ids`` (windows, length) in reading order: (length, 2, windows, hidden)."""
        count, length = ids.shape
        hidden = self.keep.shape[1]
        sides = np.stack([ids, ids[:, ::-1]])
        state = cell = np.zeros((2, count, hidden), dtype=np.float32)
        out = np.empty((length, 2, count, hidden), dtype=np.float32)
        for t in range(length):
            seen = np.stack([self.read[0][sides[0, :, t]], self.read[1][sides[1, :, t]]])
            gates = seen + state @ self.keep
            gates[..., : 3 * hidden] = _sigmoid(gates[..., : 3 * hidden])
            gates[..., 3 * hidden :] = np.tanh(gates[..., 3 * hidden :])
            take, hold, show, new = np.split(gates, 4, axis=-1)
            before, cell = cell, hold * cell + take * new
            bent = np.tanh(cell)
            if record is not None:
                record.append((state, before, take, hold, show, new, bent))
            state = show * bent
            out[t] = state
        return out

    def tag_scores(self, ids: np.ndarray, record: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Tag scores (length, windows, tags), and the joined hidden states that they come from."""
        states = self._states(ids, record)
        one = np.ones((*ids.shape[::-1], 1), dtype=np.float32)
        both = np.concatenate([states[:, 0], states[::-1, 1], one], axis=-1)
        return both @ self.score, both

    def chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each tag's probability, the expected transitions, and the log of the sum over all sequences."""
        length, _, tags = scores.shape
        follow = self.follow + _allowed(tags)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0] + follow[tags]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + follow[:tags], 1) + scores[t]
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum((scores[t + 1] + back[t + 1])[:, None, :] + follow[:tags], 2)
        whole = _log_sum(ahead[-1], 1)
        each = np.exp(ahead + back - whole[:, None])
        steps = np.zeros_like(follow)
        steps[tags] = each[0].sum(axis=0)
        pairs = ahead[:-1, :, :, None] + follow[:tags] + (scores[1:] + back[1:] - whole[:, None])[:, :, None, :]
        steps[:tags] += np.exp(pairs).sum(axis=(0, 1))
        return each, steps, whole

    def loss_and_slopes(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, tuple[np.ndarray, ...]]:
        """Mean negative log likelihood of the true ``tags`` (windows, length), and its gradient for each weight."""
        record: list = []
        scores, both = self.tag_scores(ids, record)
        each, steps, whole = self.chances(scores)
        length, count, kinds = scores.shape
        hidden = self.keep.shape[1]
        truth = tags.T
        before = np.concatenate([np.full((1, count), kinds), truth[:-1]])
        right = np.take_along_axis(scores, truth[:, :, None], 2).sum() + self.follow[before, truth].sum()
        np.put_along_axis(each, truth[:, :, None], np.take_along_axis(each, truth[:, :, None], 2) - 1, 2)
        each /= count
        np.subtract.at(steps, (before, truth), 1)
        slope_score = np.einsum("tbh,tbk->hk", both, each)
        to_both = each @ self.score.T
        to_states = np.stack([to_both[..., :hidden], to_both[::-1, :, hidden : 2 * hidden]], axis=1)
        slope_keep, gate_slopes = np.zeros_like(self.keep), np.empty((length, 2, count, 4 * hidden), dtype=self.keep.dtype)
        to_state = to_cell = np.zeros((2, count, hidden), dtype=np.float32)
        for t in range(length - 1, -1, -1):
            state, cell, take, hold, show, new, bent = record[t]
            to_state = to_state + to_states[t]
            to_cell = to_cell + to_state * show * (1 - bent**2)
            to_gates = np.concatenate(
                [to_cell * new * take * (1 - take), to_cell * cell * hold * (1 - hold), to_state * bent * show * (1 - show), to_cell * take * (1 - new**2)], axis=-1
            )
            slope_keep += state.transpose(0, 2, 1) @ to_gates
            gate_slopes[t] = to_gates
            to_state, to_cell = to_gates @ self.keep.transpose(0, 2, 1), to_cell * hold
        slope_read = np.zeros_like(self.read)
        for side, seen in enumerate((ids.T, ids[:, ::-1].T)):
            order = np.argsort(seen, axis=None, kind="stable")
            symbols, first = np.unique(seen.ravel()[order], return_index=True)
            slope_read[side, symbols] = np.add.reduceat(gate_slopes[:, side].reshape(-1, 4 * hidden)[order], first)
        return float((whole.sum() - right) / count), (slope_read, slope_keep, slope_score, steps / count)

    def fit(self, ids: np.ndarray, tags: np.ndarray, passes: int = 6, batch: int = 96, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Learn from labelled windows by Adam, with a rate that falls to a tenth."""
        rng, step = np.random.default_rng(seed), 0
        steps = passes * -(-len(ids) // batch)
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for _ in range(passes):
            order = rng.permutation(len(ids))
            for at in range(0, len(ids), batch):
                rows = order[at : at + batch]
                _, slopes = self.loss_and_slopes(ids[rows], tags[rows])
                size = np.sqrt(sum(float((s**2).sum()) for s in slopes))
                step += 1
                for w, s, m, v in zip(self.weights, slopes, mean, spread, strict=True):
                    s = s * min(1.0, 5 / (size + 1e-9))
                    m += 0.1 * (s - m)
                    v += 0.01 * (s**2 - v)
                    w -= rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of each window, and the probability of each of its tags."""
        scores, _ = self.tag_scores(ids)
        length, count, tags = scores.shape
        follow = self.follow + _allowed(tags)
        best, came = scores[0] + follow[tags], np.empty((length, count, tags), dtype=np.int8)
        for t in range(1, length):
            ways = best[:, :, None] + follow[:tags]
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        path = np.empty((length, count), dtype=np.int64)
        path[-1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            path[t - 1] = came[t][np.arange(count), path[t]]
        chances = np.take_along_axis(self.chances(scores)[0], path[:, :, None], 2)[:, :, 0]
        return path.T, chances.T
