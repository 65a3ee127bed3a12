"""A linear-chain conditional random field over the words of texts, in numpy.

Each word has hashed features: the word itself (lexicon), its first one to five
and last one to four bytes (affixes), and n-grams inside it. A label's score
for a word is the sum of its features' weights; learned transition scores join
neighbouring labels. Long texts are taken as consecutive chains of up to
``CHAIN`` words, so forward-backward runs over many chains at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHAIN = 64
TABLE = 1 << 18
PREFIXES = (1, 2, 3, 4, 5)
SUFFIXES = (1, 2, 3, 4)
INNER = (1, 3, 5)
N_FEATURES = 1 + len(PREFIXES) + len(SUFFIXES) + len(INNER)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Letters: ASCII letters in lower case, and every byte of a longer UTF-8 sequence.
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[97:123] = True
_IS_LETTER[128:] = True


@dataclass
class Words:
    """Words of a list of texts: their features, the text each is in, and their bytes' places in it."""

    features: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _lowered(raw: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and Latin-1 letters, byte by byte, so that places stay the same."""
    low = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    after = np.zeros(len(raw), bool)
    after[1:] = raw[:-1] == 0xC3
    return np.where(after & (raw >= 0x80) & (raw <= 0x9E) & (raw != 0x97), raw + 32, low).astype(np.uint8)


def words_of(texts: list[str]) -> Words:
    """Find the words of ``texts`` and hash their features; all work is on whole arrays."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    joined = _lowered(np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8))
    first = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    edge = np.diff(np.concatenate([[False], _IS_LETTER[joined]]).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # Hash of any run of bytes from running sums: (sum[end] - sum[start]) / base^start, modulo 2^64.
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(joined), _BASE)]), dtype=np.uint64)
        inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(joined), _INVERSE)]), dtype=np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
        del powers
        runs = [(start, end)]
        runs += [(start, np.minimum(start + k, end)) for k in PREFIXES]
        runs += [(np.maximum(end - k, start), end) for k in SUFFIXES]
        runs += [(np.minimum(start + k, end), np.minimum(start + k + 3, end)) for k in INNER]
        features = np.empty((len(start), N_FEATURES), np.int32)
        for k, (a, b) in enumerate(runs):
            h = (sums[b] - sums[a]) * inverse[a] + np.uint64(k + 1) * _INVERSE
            h ^= h >> np.uint64(29)
            # Feature 0 stands for no n-gram at all and is never learned.
            features[:, k] = np.where(b > a, (h * _BASE) >> np.uint64(64 - 18), 0)
    text = np.searchsorted(first, start, side="right") - 1
    return Words(features, text, start - first[text], end - first[text])


def words_in_parts(texts: list[str], size: int = 1 << 20) -> Words:
    """Like ``words_of``, with work arrays for only about ``size`` characters at a time."""
    parts, start, total = [words_of([])], 0, 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size or i + 1 == len(texts):
            found = words_of(texts[start : i + 1])
            found.text += start
            parts.append(found)
            start, total = i + 1, 0
    return Words(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("features", "text", "start", "end")))


class Chains:
    """Places of words in chains: sorted by length, so that the chains still running are always the first ones."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        new_text = np.ones(n, bool)
        new_text[1:] = text[1:] != text[:-1]
        at = np.arange(n) - np.maximum.accumulate(np.where(new_text, np.arange(n), 0))
        self.step = at % CHAIN
        chain = np.cumsum(self.step == 0) - 1
        lengths = np.bincount(chain, minlength=0)
        order = np.argsort(-lengths, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.chain = place[chain] if n else chain
        self.text = text[self.step == 0][order] if n else text
        longest = int(lengths.max()) if n else 0
        self.running = [int(np.sum(lengths > t)) for t in range(longest)]


class Crf:
    """Weights of features and transitions for a list of labels."""

    def __init__(self, n_labels: int):
        self.weights = np.zeros((TABLE, n_labels), np.float32)
        self.moves = np.zeros((n_labels, n_labels))

    def scores(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), self.weights.shape[1]), np.float32)
        for k in range(features.shape[1]):
            out += self.weights.take(features[:, k], axis=0)
        return out

    def forward_backward(
        self, scores: np.ndarray, chains: Chains, weigh: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Marginal label probabilities of each word, and each chain's log partition sum.

        With ``weigh``, also each chain's expected counts of neighbouring labels.
        """
        n_labels, running = scores.shape[1], chains.running
        count = running[0] if running else 0
        top = scores.max(axis=1, keepdims=True) if len(scores) else scores[:, :1]
        grid = np.zeros((len(running), count, n_labels), np.float32)
        grid[chains.step, chains.chain] = np.exp(scores - top)
        log_z = np.bincount(chains.chain, top[:, 0], minlength=count).astype(float)
        move = np.exp(self.moves).astype(np.float32)
        ahead, scale = np.zeros_like(grid), np.ones((len(running), count), np.float32)
        for t, n in enumerate(running):
            now = grid[t, :n] if t == 0 else (ahead[t - 1, :n] @ move) * grid[t, :n]
            scale[t, :n] = now.sum(axis=1)
            ahead[t, :n] = now / scale[t, :n, None]
        log_z += np.log(scale).sum(axis=0)
        back = np.ones_like(grid)
        pairs = np.zeros((count, n_labels, n_labels), np.float32) if weigh else None
        for t in range(len(running) - 1, 0, -1):
            n = running[t]
            right = grid[t, :n] * back[t, :n] / scale[t, :n, None]
            back[t - 1, :n] = right @ move.T
            if weigh:
                pairs[:n] += ahead[t - 1, :n, :, None] * move * right[:, None, :]
        return (ahead * back)[chains.step, chains.chain], log_z, pairs


def shared_features(words: Words, least: int = 3) -> np.ndarray:
    """Which features occur in at least ``least`` texts; others would only tell single texts apart."""
    texts = np.zeros(TABLE, np.int64)
    for column in words.features.T:  # features of different kinds rarely meet in the table
        texts += np.bincount(np.unique(column + words.text * TABLE) % TABLE, minlength=TABLE)
    shared = texts >= least
    shared[0] = False
    return shared


class AdaGrad:
    """Steps that shrink for weights that have often been changed; only ``learned`` features get weights."""

    def __init__(self, crf: Crf, learned: np.ndarray, rate: float, shrink: float):
        self.learned = learned
        self.crf, self.rate, self.shrink = crf, rate, shrink
        self.squares = np.full_like(crf.weights, 1e-6)
        self.move_squares = np.full_like(crf.moves, 1e-6)

    def step(self, features: np.ndarray, gradient: np.ndarray, moves: np.ndarray) -> None:
        """Ascend along the gradient of the words' scores and of the transitions."""
        for label in np.flatnonzero(gradient.any(axis=0)):
            spread = np.repeat(gradient[:, label], features.shape[1])
            g = np.bincount(features.ravel(), spread, minlength=TABLE)
            at = np.flatnonzero((g != 0) & self.learned)
            g = g[at] - self.shrink * self.crf.weights[at, label]
            self.squares[at, label] += g * g
            self.crf.weights[at, label] += self.rate * g / np.sqrt(self.squares[at, label])
        self.move_squares += moves * moves
        self.crf.moves += self.rate * moves / np.sqrt(self.move_squares)
