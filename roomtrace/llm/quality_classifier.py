"""Document quality by attention over passages.

Every passage of a text becomes a vector of byte classes and word repetition.
A document is the sum of its encoded passages, weighted by gated attention that
is learned from document labels alone, and a logistic layer scores that sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.llm.tables import sample_per_class, saved
from roomtrace.llm.text import Texts, frugal, slices

#: Words of a passage; labelled documents of each class to learn from, at most (about).
PASSAGE_WORDS, PER_CLASS = 64, 3000
HIDDEN, ATTENTION = 24, 12

# Byte classes: letters by case, digits, white space, other scripts, and each ASCII mark.
_CLASSES = np.zeros(256, np.int64)
_groups = [range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), (0x0A,), range(0x80, 0x100),
           *((ord(c),) for c in "!\"#$%&'()*+,-./:;<=>?@[]_{|}~")]
for _number, _group in enumerate(_groups, 1):
    _CLASSES[list(_group)] = _number
CLASSES = len(_groups) + 1


def passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A vector for each passage, and each text's first one; every text has one at least."""
    starts, ends, firsts = texts.words()
    words = np.diff(firsts)
    per_text = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(per_text)])
    inside = np.arange(first[-1]) - np.repeat(first[:-1], per_text)
    word = np.repeat(firsts[:-1], per_text) + inside * PASSAGE_WORDS
    until = np.minimum(word + PASSAGE_WORDS, np.repeat(firsts[1:], per_text))
    opening = np.repeat(texts.offsets[:-1], per_text)
    later = inside > 0
    opening[later] = starts[word[later]]
    size = np.diff(np.append(opening, len(texts.data)))
    owner = np.repeat(np.arange(len(size)) * CLASSES, size)
    shares = np.bincount(owner + _CLASSES[texts.data], minlength=len(size) * CLASSES)
    shares = shares.reshape(-1, CLASSES) / np.maximum(size, 1)[:, None]
    count = until - word
    of = np.repeat(np.arange(len(size), dtype=np.uint64), count)
    hashes = texts.hashes(starts, ends)
    keys = np.sort(of << np.uint64(40) | hashes >> np.uint64(24))
    again = np.flatnonzero(keys[1:] == keys[:-1])
    echo = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1]))
    tally = lambda at, owners: np.bincount(owners[at].astype(np.int64), minlength=len(size)) / np.maximum(count, 1)
    length = np.bincount(of.astype(np.int64), weights=ends - starts, minlength=len(size)) / np.maximum(count, 1)
    return np.column_stack([shares, tally(again, keys >> np.uint64(40)), tally(echo, of), length / 10,
                            np.log1p(count) / 4]).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and logistic score, with their gradients."""

    def __init__(self, vectors: np.ndarray, seed: int = 11) -> None:
        self.mean, self.spread = vectors.mean(0), vectors.std(0) + 1e-2
        draw = lambda *shape: np.random.default_rng([seed, *shape]).normal(0, shape[0] ** -0.5, shape)
        self.weights = {"encode": draw(vectors.shape[1], HIDDEN), "shift": np.zeros(HIDDEN),
                        "content": draw(HIDDEN, ATTENTION), "gate": draw(HIDDEN, ATTENTION) * 0.9,
                        "attend": draw(ATTENTION, 1), "score": draw(HIDDEN, 1), "bias": np.zeros(1)}

    def _forward(self, vectors: np.ndarray, first: np.ndarray) -> tuple:
        w = self.weights
        x = np.clip((vectors - self.mean) / self.spread, -8, 8)
        hidden = np.maximum(x @ w["encode"] + w["shift"], 0)
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        strength = np.exp(np.clip((content * gate) @ w["attend"], -30, 30))
        attention = strength / np.repeat(np.add.reduceat(strength, first[:-1]), np.diff(first), 0)
        pooled = np.add.reduceat(attention * hidden, first[:-1])
        return x, hidden, content, gate, attention, pooled, _sigmoid(pooled @ w["score"] + w["bias"])[:, 0]

    def scores(self, vectors: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(vectors, first)[-1]

    def gradients(self, vectors: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, sizes = self.weights, np.diff(first)
        x, hidden, content, gate, attention, pooled, score = self._forward(vectors, first)
        error = ((score - labels) / len(labels))[:, None]
        to_pooled = np.repeat(error @ w["score"].T, sizes, 0)
        pull = (to_pooled * hidden).sum(1, keepdims=True)
        mean_pull = np.repeat(np.add.reduceat(attention * pull, first[:-1]), sizes, 0)
        to_strength = attention * (pull - mean_pull)
        to_both = to_strength @ w["attend"].T
        to_content, to_gate = to_both * gate * (1 - content ** 2), to_both * content * gate * (1 - gate)
        to_hidden = attention * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_hidden *= hidden > 0
        return {"encode": x.T @ to_hidden, "shift": to_hidden.sum(0), "content": hidden.T @ to_content,
                "gate": hidden.T @ to_gate, "attend": (content * gate).T @ to_strength,
                "score": pooled.T @ error, "bias": error.sum(0)}


def train(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, rate: float = 0.01,
          seed: int = 11) -> AttentionModel:
    """Fit by Adam on documents given as their passages' vectors."""
    model, rng = AttentionModel(np.concatenate(bags), seed), np.random.default_rng(seed)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 64)):
            step += 1
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in batch])])
            for k, g in model.gradients(np.concatenate([bags[i] for i in batch]), first, labels[batch]).items():
                m = moments[k]
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                model.weights[k] -= (rate * (1 - epoch / epochs) * (m[0] / (1 - 0.9 ** step))
                                     / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8))
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> AttentionModel | None:
    """Learn from about ``per_class`` documents of each value (0 or 1) of ``labels[label]``.

    Null labels are left out.  Without labelled documents there is no model.
    """
    picked = saved(sample_per_class(labels, label, per_class), "quality-sample")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                vectors, first = passages(Texts(batch["text"][start:end]))
                yield pa.RecordBatch.from_arrays(
                    [batch["label"][start:end], pa.array([vectors[a:b].tobytes() for a, b in zip(first, first[1:])])],
                    ["label", "passages"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
              .select("text", F.col(label).cast("double").alias("label"))
              .mapInArrow(frugal(encode), "label double, passages binary").toPandas().sort_values(["label", "passages"]))
    if sample.empty:
        return None
    bags = [np.frombuffer(p, np.float32).reshape(-1, CLASSES + 4) for p in sample["passages"]]
    return train(bags, sample["label"].to_numpy())


def scored(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every whole text.

    Null and empty texts are one empty passage.  Without a model all score 0.5.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                found = (np.full(end - start, 0.5) if model is None
                         else model.scores(*passages(Texts(batch["text"][start:end]))))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:end], pa.array(found, pa.float64())],
                                                 ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(frugal(score), f"doc_id {kind}, score double")
