"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters are looked up as gate inputs directly, which is the same as an
embedding followed by a matrix and needs no product.
"""

from __future__ import annotations

import numpy as np

# ASCII characters stand for themselves; then letters and everything else.
ALPHABET = 130
HIDDEN = 16


def character_codes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < 128, codes, np.where(codes < 0x250, 128, 129)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags every character of equally long windows."""

    def __init__(self, tags: int, hidden: int = HIDDEN, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.2, shape).astype(np.float32)
        self.hidden, self.tags = hidden, tags
        self.p = {"in0": draw(ALPHABET, 4 * hidden), "in1": draw(ALPHABET, 4 * hidden), "re0": draw(hidden, 4 * hidden),
                  "re1": draw(hidden, 4 * hidden), "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "move": draw(tags, tags)}

    def _read(self, x: np.ndarray, side: int) -> tuple[np.ndarray, list]:
        """Hidden states (time, row, hidden) of one direction over x (time, row), and what its gradient needs."""
        n, table, again = self.hidden, self.p[f"in{side}"], self.p[f"re{side}"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.empty((*x.shape, n), np.float32), []
        for t in range(len(x))[:: -1 if side else 1]:
            z = table[x[t]] + h @ again
            g = _sigmoid(z[:, :3 * n])
            i, f, o, u = g[:, :n], g[:, n:2 * n], g[:, 2 * n:], np.tanh(z[:, 3 * n:])
            kept.append((t, h, c, i, f, o, u))
            c = f * c + i * u
            h = o * np.tanh(c)
            states[t] = h
        return states, kept

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Each tag's score at (time, row), before transitions."""
        return np.concatenate([self._read(x, 0)[0], self._read(x, 1)[0]], 2) @ self.p["out"] + self.p["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window (row, time)."""
        scores, move = self.scores(windows.T), self.p["move"]
        best, back = scores[0], []
        for s in scores[1:]:
            steps = best[:, :, None] + move
            back.append(steps.argmax(1))
            best = steps.max(1) + s
        tags = [best.argmax(1)]
        for b in reversed(back):
            tags.append(b[np.arange(len(b)), tags[-1]])
        return np.stack(tags[::-1], 1)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log-likelihood of tags y given characters x, both (time, row)."""
        p, n, (steps, rows) = self.p, self.hidden, x.shape
        sides = [self._read(x, 0), self._read(x, 1)]
        states = np.concatenate([s for s, _ in sides], 2)
        scores, move, at = states @ p["out"] + p["bias"], p["move"], np.arange(rows)
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            ahead.append(_logsum(ahead[-1][:, :, None] + move, 1) + scores[t])
            behind.append(_logsum((behind[-1] + scores[steps - t])[:, None, :] + move, 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = _logsum(ahead[-1], 1)[:, None]
        d = np.exp(ahead + behind - total)
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores + behind)[1:, :, None, :] - total[:, :, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:-1], y[1:]), 1)
        d[np.arange(steps)[:, None], at, y] -= 1
        grads = {"out": np.einsum("trh,trk->hk", states, d, optimize=True), "bias": d.sum((0, 1)), "move": pairs}
        above = d @ p["out"].T
        for side, (_, kept) in enumerate(sides):
            dh_next = dc = np.zeros((rows, n), np.float32)
            dz_all, again = np.empty((steps, rows, 4 * n), np.float32), np.zeros_like(p["re0"])
            for t, h, c, i, f, o, u in reversed(kept):
                now = np.tanh(f * c + i * u)
                dh = above[t][:, side * n:(side + 1) * n] + dh_next
                dc = dc + dh * o * (1 - now * now)
                dz = np.concatenate([dc * u * i * (1 - i), dc * c * f * (1 - f), dh * now * o * (1 - o), dc * i * (1 - u * u)], 1)
                dz_all[t], dc = dz, dc * f
                again += h.T @ dz
                dh_next = dz @ p[f"re{side}"].T
            places = np.zeros((ALPHABET, x.size), np.float32)
            places[x.ravel(), np.arange(x.size)] = 1
            grads |= {f"in{side}": places @ dz_all.reshape(x.size, -1), f"re{side}": again}
        return {k: g / rows for k, g in grads.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, rows: int = 64, rate: float = 0.02, seed: int = 9) -> None:
        """Adam steps over random windows (row, time) and their tags."""
        random = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = random.integers(0, len(windows), rows)
            for k, g in self.gradient(windows[pick].T, tags[pick].T).items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                slower = rate * (1 - step / (steps + 1))
                self.p[k] = (self.p[k] - slower * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
