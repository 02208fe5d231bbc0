"""A character tagger in numpy: bidirectional LSTM with CRF transitions.

Characters are reduced to classes (lower-case letter, capital, digit, each
ASCII sign by itself, other letter, anything else).  Training maximises the
likelihood of whole label sequences; decoding takes the best sequence.
"""

from __future__ import annotations

import numpy as np

PAD, LOWER, UPPER, DIGIT, LETTER, OTHER = range(6)
CLASSES = 6 + 128


def symbols(texts: list[str], width: int) -> np.ndarray:
    """Class of every character, one row per text, padded to `width`."""
    out = np.full((len(texts), width), PAD, np.int16)
    for k, text in enumerate(texts):
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[:width]
        row = np.where(code < 128, code + 6, np.where(code < 0x2000, LETTER, OTHER)).astype(np.int16)
        row[(code >= 97) & (code <= 122)] = LOWER
        row[(code >= 65) & (code <= 90)] = UPPER
        row[(code >= 48) & (code <= 57)] = DIGIT
        out[k, :len(row)] = row
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(inputs: np.ndarray, recurrent: np.ndarray, keep: bool = False):
    """LSTM over (time, batch, 4 * hidden) input gates; hidden states, and with
    `keep` what the backward pass needs."""
    steps, n, width = inputs.shape
    hidden = width // 4
    h, c, states, kept = np.zeros((n, hidden), np.float32), np.zeros((n, hidden), np.float32), np.empty((steps, n, hidden), np.float32), []
    for t in range(steps):
        z = inputs[t] + h @ recurrent
        gates, new = _sigmoid(z[:, :3 * hidden]), np.tanh(z[:, 3 * hidden:])
        i, f, o = gates[:, :hidden], gates[:, hidden:2 * hidden], gates[:, 2 * hidden:]
        before, last = c, h
        c = f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        if keep:
            kept.append((i, f, o, new, before, squashed, last))
    return states, kept


def _back(kept, recurrent: np.ndarray, grad: np.ndarray):
    """Gradients of the input gates and the recurrent weights."""
    into, d_rec = np.empty((len(kept), grad.shape[1], recurrent.shape[1]), np.float32), np.zeros_like(recurrent)
    dh, dc = np.zeros_like(grad[0]), np.zeros_like(grad[0])
    for t in range(len(kept) - 1, -1, -1):
        i, f, o, new, before, squashed, last = kept[t]
        dh = dh + grad[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
        into[t] = dz
        d_rec += last.T @ dz
        dh, dc = dz @ recurrent.T, dc * f
    return into, d_rec


class Tagger:
    """Parameters: per direction input (by class) and recurrent weights, the
    layer from states to labels, and label-to-label transitions."""

    def __init__(self, width: int, labels: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        def start(*shape):
            return rng.normal(0, 0.3, shape).astype(np.float32)
        self.width = width
        self.p = {"in0": start(CLASSES, 4 * hidden), "in1": start(CLASSES, 4 * hidden), "rec0": start(hidden, 4 * hidden),
                  "rec1": start(hidden, 4 * hidden), "out": start(2 * hidden, labels), "bias": np.zeros(labels, np.float32),
                  "next": np.zeros((labels, labels), np.float32)}

    def emissions(self, sym: np.ndarray, keep: bool = False):
        """(time, batch, labels) scores."""
        seq = sym.T
        ahead, k0 = _run(self.p["in0"][seq], self.p["rec0"], keep)
        behind, k1 = _run(self.p["in1"][seq[::-1]], self.p["rec1"], keep)
        both = np.concatenate([ahead, behind[::-1]], axis=2)
        return both @ self.p["out"] + self.p["bias"], both, k0, k1

    def gradient(self, sym: np.ndarray, gold: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood, by the forward-backward sums."""
        e, both, k0, k1 = self.emissions(sym, keep=True)
        steps, n, labels = e.shape
        move = np.exp(self.p["next"])
        local = np.exp(e - e.max(axis=2, keepdims=True))
        up, down = np.empty_like(e), np.empty_like(e)
        up[0] = local[0] / local[0].sum(1, keepdims=True)
        for t in range(1, steps):
            x = (up[t - 1] @ move) * local[t]
            up[t] = x / x.sum(1, keepdims=True)
        down[-1] = 1 / labels
        for t in range(steps - 2, -1, -1):
            x = (local[t + 1] * down[t + 1]) @ move.T
            down[t] = x / x.sum(1, keepdims=True)
        share = up * down
        share /= share.sum(2, keepdims=True)
        d_next = np.zeros_like(move)
        for t in range(1, steps):
            right = local[t] * down[t]
            total = ((up[t - 1] @ move) * right).sum(1)
            d_next += move * ((up[t - 1] / total[:, None]).T @ right)
        labels_t = gold.T
        np.add.at(d_next, (labels_t[:-1].ravel(), labels_t[1:].ravel()), -1)
        share[np.arange(steps)[:, None], np.arange(n)[None, :], labels_t] -= 1
        de = share / n
        d_both = de @ self.p["out"].T
        half = both.shape[2] // 2
        g0, r0 = _back(k0, self.p["rec0"], d_both[:, :, :half])
        g1, r1 = _back(k1, self.p["rec1"], d_both[::-1, :, half:])
        is_class = np.eye(CLASSES, dtype=np.float32)[sym.T].reshape(steps * n, CLASSES)
        d_in0 = is_class.T @ g0.reshape(steps * n, -1)
        d_in1 = is_class.T @ g1[::-1].reshape(steps * n, -1)
        return {"in0": d_in0, "in1": d_in1, "rec0": r0, "rec1": r1, "next": d_next / n, "bias": de.sum((0, 1)),
                "out": both.reshape(steps * n, -1).T @ de.reshape(steps * n, -1)}

    def labels(self, sym: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best label sequence of each row, and each label's softmax share."""
        e = self.emissions(sym)[0]
        steps, n, _ = e.shape
        score, came = e[0], np.empty(e.shape, np.int8)
        for t in range(1, steps):
            paths = score[:, :, None] + self.p["next"]
            came[t] = paths.argmax(1)
            score = paths.max(1) + e[t]
        best = np.empty((steps, n), np.int8)
        best[-1] = score.argmax(1)
        for t in range(steps - 1, 0, -1):
            best[t - 1] = came[t][np.arange(n), best[t]]
        share = np.exp(e - e.max(2, keepdims=True))
        share /= share.sum(2, keepdims=True)
        return best.T, np.take_along_axis(share, best[:, :, None].astype(np.int64), 2)[:, :, 0].T

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int, float]]]:
        """(kind, start, end, mean surety) of every labelled run.  A run begins
        with a start label, or with an inside label behind another kind's.  One
        that the window's edge cuts is left to the next window."""
        best, share = self.labels(symbols(texts, self.width))
        out = []
        for k, text in enumerate(texts):
            row, found, size = best[k], [], min(len(text), self.width)
            inside = row[:size] + row[:size] % 2
            begins = (row[:size] % 2 == 1) | ((inside > 0) & (inside != np.append(inside[:1], inside[:-1])))
            for a in np.flatnonzero(begins):
                b = a + 1
                while b < size and row[b] == inside[a]:
                    b += 1
                if b < self.width:
                    found.append(((int(row[a]) - 1) // 2, int(a), int(b), float(share[k, a:b].mean())))
            out.append(found)
        return out


def train(texts: list[str], gold: np.ndarray, width: int, labels: int, steps: int = 200, batch: int = 100,
          rate: float = 0.02, seed: int = 3) -> Tagger:
    """Adam on random batches, with a rate that falls to zero."""
    tagger, sym, rng = Tagger(width, labels, seed=seed), symbols(texts, width), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in tagger.p.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.p.items()}
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(texts), batch)
        for k, g in tagger.gradient(sym[pick], gold[pick].astype(np.int64)).items():
            g = np.clip(g, -1, 1)
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            tagger.p[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9 ** step))
                            / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return tagger
