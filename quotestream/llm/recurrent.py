"""A small bidirectional gated recurrent network with attention pooling.

It reads windows of words. A word's input is the sum of embeddings of its
features: the word itself and character pieces of it, each looked up in a
lexicon of features that training has seen often enough. All arithmetic is
numpy over whole batches of windows; arrays are time-major.
"""

from collections.abc import Iterator

import numpy as np

WIDTH = 12
STATE = 12
#: Windows scored at once, few enough to stay in a core's cache.
BLOCK_WINDOWS = 1024
_SLOT_BITS = 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Lexicon:
    """Numbers features by their hashes; 0 stands for all unknown ones."""

    def __init__(self, hashes: np.ndarray):
        """``hashes`` in falling order of importance."""
        slots, first = np.unique(hashes >> np.uint64(64 - _SLOT_BITS), return_index=True)
        self.hashes = np.concatenate([np.zeros(1, np.uint64), hashes[first]])
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._slots[slots.astype(np.int64)] = np.arange(1, len(self.hashes))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = self._slots[(hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        return np.where(self.hashes[at] == hashes, at, 0)


class WindowNetwork:
    """Log-odds for windows, given each word's feature numbers."""

    def __init__(self, n_features: list[int], seed: int = 7):
        random = np.random.default_rng(seed)
        size = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        #: One table for all kinds of features; each kind starts at its offset.
        self.offsets = np.cumsum([0, *n_features[:-1]])
        self.weights = {
            "words": (0.1 * random.normal(0, 1, (sum(n_features), WIDTH))).astype(np.float32),
            "input": size(WIDTH, 6 * STATE), "input_bias": np.zeros(6 * STATE, np.float32),
            "forward": size(STATE, 3 * STATE), "backward": size(STATE, 3 * STATE),
            "attention": size(2 * STATE), "output": size(2 * STATE), "bias": np.zeros(1, np.float32)}
        self.weights["words"][self.offsets] = 0

    def _direction(self, gates: np.ndarray | list, recurrent: np.ndarray, keep: list | None) -> np.ndarray:
        state, out = np.zeros((len(gates[0]), STATE), np.float32), np.empty((len(gates), len(gates[0]), STATE), np.float32)
        for step, gate in enumerate(gates):
            own = state @ recurrent
            both = _sigmoid(gate[:, :2 * STATE] + own[:, :2 * STATE])
            update, reset = both[:, :STATE], both[:, STATE:]
            new = np.tanh(gate[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
            if keep is not None:
                keep.append((state, update, reset, new, own[:, 2 * STATE:]))
            state = out[step] = new + update * (state - new)
        return out

    def _gates(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = sum(self.weights["words"][features[..., k] + at] for k, at in enumerate(self.offsets))
        return inputs, inputs @ self.weights["input"] + self.weights["input_bias"]

    def _pool(self, states: np.ndarray, inside: np.ndarray) -> tuple:
        scores = np.where(inside, states @ self.weights["attention"], -30)
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", share, states)
        return share, pooled, pooled @ self.weights["output"] + self.weights["bias"]

    def log_odds(self, features: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """For windows [start, end) of at most ``length`` words, in order."""
        out = np.zeros(len(starts), np.float32)
        for i in range(0, len(starts), BLOCK_WINDOWS):
            a, b = starts[i:i + BLOCK_WINDOWS], ends[i:i + BLOCK_WINDOWS]
            # overlapping windows share the work on their words; row 0 stands for the places behind a window's end
            _, gates = self._gates(features[a[0]:b.max()])
            gates = np.concatenate([np.zeros((1, 6 * STATE), np.float32), gates])
            at = a + np.arange(length)[:, None]
            inside = at < b
            at = np.where(inside, at - a[0] + 1, 0)
            ahead, behind = (np.ascontiguousarray(x) for x in np.split(gates, 2, axis=1))
            states = np.concatenate([
                self._direction([ahead[x] for x in at], self.weights["forward"], None),
                self._direction([behind[x] for x in at[::-1]], self.weights["backward"], None)[::-1]], axis=-1)
            out[i:i + BLOCK_WINDOWS] = self._pool(states, inside)[2]
        return out

    def _back(self, gradient: np.ndarray, kept: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        towards, own = np.zeros_like(gradient[0]), np.zeros_like(recurrent)
        gates = np.empty((*gradient.shape[:2], 3 * STATE), np.float32)
        for step in range(len(kept) - 1, -1, -1):
            state, update, reset, new, candidate = kept[step]
            towards = towards + gradient[step]
            d_new = towards * (1 - update) * (1 - new * new)
            gates[step] = np.concatenate([towards * (state - new) * update * (1 - update),
                                          d_new * candidate * reset * (1 - reset), d_new], axis=1)
            inner = np.concatenate([gates[step][:, :2 * STATE], d_new * reset], axis=1)
            own += state.T @ inner
            towards = towards * update + inner @ recurrent.T
        return gates, own

    def gradients(self, features: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss; ``features`` is (length, windows, kinds)."""
        w, kept = self.weights, ([], [])
        inputs, gates = self._gates(features)
        gates = gates * inside[..., None]
        states = np.concatenate([self._direction(gates[..., :3 * STATE], w["forward"], kept[0]),
                                 self._direction(gates[::-1, :, 3 * STATE:], w["backward"], kept[1])[::-1]], axis=-1)
        share, pooled, log_odds = self._pool(states, inside)
        error = (_sigmoid(log_odds) - labels) / len(labels)
        to_pooled = error[:, None] * w["output"]
        to_share = np.einsum("tbs,bs->tb", states, to_pooled)
        to_score = share * (to_share - (share * to_share).sum(axis=0))
        to_states = share[..., None] * to_pooled + to_score[..., None] * w["attention"]
        ahead, forward = self._back(to_states[..., :STATE], kept[0], w["forward"])
        behind, backward = self._back(to_states[::-1, :, STATE:], kept[1], w["backward"])
        to_gates = np.concatenate([ahead, behind[::-1]], axis=-1) * inside[..., None]
        to_inputs = (to_gates @ w["input"].T).reshape(-1, WIDTH)
        flat = (features + self.offsets).reshape(len(to_inputs), -1)
        words = np.stack([sum(np.bincount(flat[:, k], to_inputs[:, i], len(w["words"])) for k in range(flat.shape[1]))
                          for i in range(WIDTH)], axis=1)
        words[self.offsets] = 0
        return {"words": words.astype(np.float32), "forward": forward, "backward": backward,
                "input": inputs.reshape(-1, WIDTH).T @ to_gates.reshape(-1, 6 * STATE),
                "input_bias": to_gates.sum(axis=(0, 1)), "attention": np.einsum("tb,tbs->s", to_score, states),
                "output": error @ pooled, "bias": error.sum(keepdims=True)}

    def fit(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float = 0.01) -> None:
        """Adam steps over batches of (features, inside, labels)."""
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step, batch in enumerate(batches, 1):
            for name, gradient in self.gradients(*batch).items():
                first[name] += 0.1 * (gradient - first[name])
                second[name] += 0.01 * (gradient * gradient - second[name])
                scale = rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                self.weights[name] -= scale * first[name] / (np.sqrt(second[name]) + 1e-8)
