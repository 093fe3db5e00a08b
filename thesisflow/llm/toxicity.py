"""Toxicity: a bidirectional gated recurrent network with attention pooling, trained and run in numpy.

Each word enters as the sum of a vector for the whole word and vectors for its first and its last characters, so
inflected forms of an insult, compounds that end in one and forms with another first letter count as well.  The network reads overlapping windows of ``WINDOW`` words in both directions, weighs
the words by attention and gives each window a probability.  A document is as toxic as its worst window.

Labels mark whole documents, so training takes the currently worst window of each toxic document as its example and
the worst windows of each clean document as counterexamples.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thesisflow.llm import tables
from thesisflow.llm.labelled import fitted, held_out
from thesisflow.llm.textops import NOT_LETTER, Words, mix, text_groups

WINDOW = 24
STRIDE = 12
LEADING = (4, 6, 8)  # bytes of a word's beginning that have a vector of their own
CLOSING = (4, 6)  # and those of its end
VOCABULARY = 8192
SIZE = 8  # of word vectors and of the state in each direction
SURPRISE = 3.5  # standard deviations from chance that give a word or a part of it a vector
LEAN = 1.5  # least log-odds of such a word: the subject or language of toxic texts leans less
EXAMPLES = 3  # windows of a document that training looks at
EPOCHS = 16
SAMPLE = 1500, 20_000  # bounds of the training sample: documents of each class, characters of one text


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its first and last characters, one column for each; 0 where a word is shorter."""
    words = Words(data, offsets, NOT_LETTER, fold_accents=True)
    out = np.zeros((len(words.start), 1 + len(LEADING) + len(CLOSING)), dtype=np.uint64)
    out[:, 0] = words.hashes()
    length = words.end - words.start
    for k, size in enumerate((*LEADING, *CLOSING), start=1):
        part = (words.hashes(end=np.minimum(words.start + size, words.end)) if k <= len(LEADING)
                else words.hashes(start=np.maximum(words.end - size, words.start)))
        out[:, k] = np.where(length >= size, mix(part + np.uint64(100 * k + size)), np.uint64(0))
    return out, words.bounds


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end of the text and text number of every window; each text has one at least."""
    count = np.diff(bounds)
    per_text = np.maximum(0, -(-(count - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(count)), per_text)
    step = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return bounds[:-1][text] + STRIDE * step, bounds[1:][text], text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityNetwork:
    """Word vectors, two gated recurrent units, attention and output weights."""

    def __init__(self, features: np.ndarray, lean: np.ndarray, seed: int = 5):
        """``features``: sorted hashes that have a vector; ``lean``: how much each leans to toxic texts."""
        rng = np.random.default_rng(seed)
        self.features = features
        self._seen = np.zeros(1 << 20, dtype=bool)
        self._seen[(features >> np.uint64(44)).astype(np.int64)] = True

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

        vectors = rng.normal(0, 0.1, (len(features) + 1, SIZE)).astype(np.float32)
        vectors[1:, 0] = lean
        vectors[0] = 0  # words without a vector
        self.p = {"vectors": vectors, "attend": start(2 * SIZE, SIZE), "focus": start(SIZE), "out": start(2 * SIZE),
                  "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.p |= {f"{way}_in": start(SIZE, 3 * SIZE), f"{way}_state": start(SIZE, 3 * SIZE),
                       f"{way}_bias": np.zeros(3 * SIZE, np.float32)}

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each feature's vector, 0 if it has none."""
        rows = np.zeros(hashes.shape, dtype=np.int32)
        for k in range(hashes.shape[1]):
            maybe = np.flatnonzero(self._seen[(hashes[:, k] >> np.uint64(44)).astype(np.int64)])
            if len(maybe):
                asked = hashes[maybe, k]
                at = np.minimum(np.searchsorted(self.features, asked), len(self.features) - 1)
                rows[maybe, k] = np.where(self.features[at] == asked, at + 1, 0)
        return rows

    def _recur(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each word, (words, windows, SIZE), and what the backward pass needs."""
        steps = range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1)
        state_in, h = self.p[f"{way}_state"], np.zeros((x.shape[1], SIZE), dtype=np.float32)
        gates_in = x @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
        states, kept = np.empty((len(x), x.shape[1], SIZE), dtype=np.float32), []
        for t in steps:
            gates = _sigmoid(gates_in[t, :, :2 * SIZE] + h @ state_in[:, :2 * SIZE])
            update, reset = gates[:, :SIZE], gates[:, SIZE:]
            fresh = np.tanh(gates_in[t, :, 2 * SIZE:] + (reset * h) @ state_in[:, 2 * SIZE:])
            kept.append((t, h, update, reset, fresh))
            h = states[t] = h + update * (fresh - h)
        return states, kept

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability of each window; ``rows`` are its words' vectors, (words, windows, features)."""
        x = self.p["vectors"][rows].sum(axis=2)
        ahead, kept_ahead = self._recur(x, "ahead")
        back, kept_back = self._recur(x, "back")
        states = np.concatenate([ahead, back], axis=2)
        seen = np.tanh(states @ self.p["attend"])
        weight = np.exp(seen @ self.p["focus"])
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        return _sigmoid(pooled @ self.p["out"] + self.p["bias"]), (x, states, seen, weight, pooled, kept_ahead, kept_back)

    def gradients(self, rows: np.ndarray, error: np.ndarray, cache: tuple) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its derivative ``error`` by each window's log-odds."""
        x, states, seen, weight, pooled, *kept = cache
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        by_pooled = error[:, None] * self.p["out"]
        by_weight = (states * by_pooled).sum(axis=2)
        by_logit = weight * (by_weight - (weight * by_weight).sum(axis=0))
        g["focus"] = np.einsum("twk,tw->k", seen, by_logit)
        by_seen = by_logit[:, :, None] * self.p["focus"] * (1 - seen ** 2)
        g["attend"] = np.einsum("twi,twk->ik", states, by_seen)
        by_states = weight[:, :, None] * by_pooled + by_seen @ self.p["attend"].T
        by_x = np.zeros_like(x)
        for way, steps, part in zip(("ahead", "back"), kept, (slice(0, SIZE), slice(SIZE, None))):
            state_in = self.p[f"{way}_state"]
            by_gates = np.empty((len(x), x.shape[1], 3 * SIZE), dtype=np.float32)
            g[f"{way}_state"] = np.zeros_like(state_in)
            by_h = np.zeros((x.shape[1], SIZE), dtype=np.float32)
            for t, h, update, reset, fresh in reversed(steps):
                by_h = by_h + by_states[t, :, part]
                by_fresh = by_h * update * (1 - fresh ** 2)
                by_reset_h = by_fresh @ state_in[:, 2 * SIZE:].T
                by_two = np.concatenate([by_h * (fresh - h) * update * (1 - update),
                                         by_reset_h * h * reset * (1 - reset)], axis=1)
                by_gates[t] = np.concatenate([by_two, by_fresh], axis=1)
                g[f"{way}_state"][:, :2 * SIZE] += h.T @ by_two
                g[f"{way}_state"][:, 2 * SIZE:] += (reset * h).T @ by_fresh
                by_h = by_h * (1 - update) + by_reset_h * reset + by_two @ state_in[:, :2 * SIZE].T
            g[f"{way}_in"] = np.einsum("twi,twk->ik", x, by_gates)
            g[f"{way}_bias"] = by_gates.sum(axis=(0, 1))
            by_x += by_gates @ self.p[f"{way}_in"].T
        g["vectors"] = np.zeros_like(self.p["vectors"])
        for k in range(rows.shape[2]):
            np.add.at(g["vectors"], rows[:, :, k].ravel(), by_x.reshape(-1, SIZE))
        g["vectors"][0] = 0
        return g

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of the worst window of each text."""
        hashes, bounds = word_features(data, offsets)
        rows = self.known(hashes)
        first, end, text = windows(bounds)
        found = np.concatenate([[0], np.cumsum(rows.any(axis=1))])
        # Windows in which no word has a vector are all the same to the network: one run serves them all.
        telling = np.flatnonzero(found[np.minimum(first + WINDOW, end)] > found[first])
        blank = self.forward(np.zeros((WINDOW, 1, rows.shape[1]), dtype=np.int32))[0][0]
        score = np.full(len(first), blank, dtype=np.float64)
        for low in range(0, len(telling), 2048):
            some = telling[low:low + 2048]
            score[some] = self.forward(window_rows(rows, first[some], end[some]))[0]
        worst = np.zeros(len(offsets) - 1)
        np.maximum.at(worst, text, score)
        return worst


def window_rows(rows: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Vector rows of the windows' words, (words, windows, features); 0 past the end of a text."""
    at = first + np.arange(WINDOW)[:, None]
    inside = at < end
    return np.where(inside[:, :, None], rows[np.minimum(at, len(rows) - 1)], 0)


def _telling_features(hashes: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur in toxic texts more or less often than chance allows, and their log-odds.

    An occurrence counts once for each word before it, so that copies of a text don't count again.
    """
    before = np.concatenate([hashes[:1, 0], hashes[:-1, 0]])
    in_toxic = np.repeat(toxic, np.diff(bounds)).astype(np.uint64)
    before = mix(before + in_toxic)
    parts = []
    for column in hashes.T:  # one kind of feature at a time, which keeps memory low
        filled = np.flatnonzero(column)
        found = column[filled]
        once = np.unique(mix(found + before[filled]), return_index=True)[1]
        own, at = np.unique(found[once], return_inverse=True)
        parts.append((own, np.bincount(at, weights=in_toxic[filled][once], minlength=len(own)),
                      np.bincount(at, minlength=len(own))))
        kept = parts[-1][2] >= 3
        share = np.clip(parts[-1][1].sum() / max(1, len(once)), 1e-3, 1 - 1e-3)
        parts[-1] = tuple(part[kept] for part in parts[-1]) + (np.full(kept.sum(), share),)
    names, bad, times, share = (np.concatenate(part) for part in zip(*parts))
    order = np.argsort(names, kind="stable")
    names, bad, times, share = names[order], bad[order], times[order], share[order]
    surprise = (bad - share * times) / np.sqrt(share * (1 - share) * times + 1)
    lean = np.log((bad + 0.5 * share) / (times - bad + 0.5 * (1 - share))) - np.log(share / (1 - share))
    chosen = np.flatnonzero((np.abs(surprise) > SURPRISE) & (np.abs(lean) > LEAN))
    chosen = np.sort(chosen[np.argsort(-np.abs(surprise[chosen]), kind="stable")[:VOCABULARY]])
    return names[chosen], (lean[chosen] / 4).astype(np.float32)


def fit(sample: pa.Table, seed: int = 5) -> ToxicityNetwork:
    """Train the network on labelled texts ``(text, label)``."""
    toxic = sample["label"].to_numpy().astype(np.float64)
    parts = [word_features(data, offsets) for _, data, offsets in text_groups(sample["text"])]
    if not parts or toxic.min() == toxic.max():
        blank = ToxicityNetwork(np.zeros(0, np.uint64), np.zeros(0, np.float32), seed)
        blank.p["out"][:] = 0
        blank.p["bias"][:] = -4.0 if not len(toxic) or toxic.max() == 0 else 4.0
        return blank
    shift = np.cumsum([0] + [len(h) for h, _ in parts])
    bounds = np.concatenate([[0], *[b[1:] + s for (_, b), s in zip(parts, shift)]])
    hashes = np.concatenate([h for h, _ in parts])
    del parts
    net = ToxicityNetwork(*_telling_features(hashes, bounds, toxic), seed)
    rows = net.known(hashes)
    del hashes
    first, end, text = windows(bounds)

    # The windows of each text that lean most to toxic texts.
    lean = np.concatenate([[0], np.cumsum(net.p["vectors"][:, 0][rows].max(axis=1, initial=0))])
    order = np.lexsort((-(lean[np.minimum(first + WINDOW, end)] - lean[first]), text))
    place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    chosen = order[place < EXAMPLES]
    inputs, owner = window_rows(rows, first[chosen], end[chosen]), text[chosen]

    rng = np.random.default_rng(seed)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0
    begin = np.searchsorted(owner, np.arange(len(toxic)))
    worst = begin
    for epoch in range(EPOCHS):
        if epoch:
            score = np.concatenate([net.forward(inputs[:, i:i + 4096])[0] for i in range(0, len(owner), 4096)])
            by_score = np.lexsort((-score, owner))
            worst = by_score[begin]
        examples = np.concatenate([worst[toxic == 1], np.flatnonzero(toxic[owner] == 0)])
        share = np.clip(toxic[owner[examples]].mean(), 0.05, 0.95)
        examples = rng.permutation(examples)
        for low in range(0, len(examples), 256):
            some = examples[low:low + 256]
            wanted = toxic[owner[some]]
            score, cache = net.forward(inputs[:, some])
            balance = np.where(wanted == 1, 0.35 / share, 0.65 / (1 - share))
            error = ((score - wanted) * balance / len(some)).astype(np.float32)
            step += 1
            for k, g in net.gradients(inputs[:, some], error, cache).items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                net.p[k] -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return net


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function that scores a text column between 0 and 1, learnt from ``docs`` and ``labels``.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1).  Whole texts are read, of any length.  Null
    and empty texts are scored like a text without any known word.  Without toxic labels every score is near 0.
    """
    net = docs.sparkSession.sparkContext.broadcast(fitted(fit, docs, labels, "toxic", *SAMPLE))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [net.value.scores(data, offsets) for _, data, offsets in text_groups(text)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, cut: float = 0.3) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from ``cut`` on).

    Repeated rows get equal scores, other columns are ignored, and an empty table gives an empty result.
    """
    score = toxicity_score(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the table of labels."""
    return toxicity_scores(tables.documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
