"""Language identification from averaged subword embeddings.

Texts become bytes in lower case with everything but letters as spaces.  Each
run of three bytes is hashed to a bucket with a small embedding; a text is the
mean of its embeddings, classified by a linear softmax.  Both are trained by
stochastic gradient descent.  A calibrated temperature makes scores
probabilities.  They only compare learned languages, so a text is rejected by how
unusual its runs of bytes are in each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.llm.tables import sample_per_class, saved
from roomtrace.llm.text import Texts, frugal, runs, slices

BUCKET_BITS, DIMENSIONS = 12, 16
#: Documents of each language to learn from, at most (about).
PER_LANGUAGE = 500
#: A text is rejected when the mean log share of its runs lies further below the
#: usual one of each language than REACH times the distance that 99 % of
#: calibration texts keep, and than LEAST_REACH.  Texts of few runs may lie further.
REACH, LEAST_REACH, FEW_RUNS = 2.0, 1.0, 50
#: Share of a run that a language's texts do not have.
UNSEEN = 2e-5
UNDETERMINED = "und"

_LETTERS = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x61, 0x7B), (0x80, 0x100)):
    _LETTERS[_low:_high] = np.arange(_low, _high)


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of three bytes around a letter, and where each text's start."""
    data = _LETTERS[texts.data].astype(np.uint32)
    codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    valid = data[1:-1] != 0x20
    edges = texts.offsets[1:-1]
    valid[np.concatenate([edges - 1, edges - 2]).clip(0, max(0, len(valid) - 1))[:len(valid) * 2]] = False
    before = np.concatenate([[0], np.cumsum(valid)])
    buckets = codes[valid] * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    return buckets, before[texts.offsets.clip(0, len(valid))]


def lower_texts(column: pa.Array) -> Texts:
    return Texts(pc.utf8_lower(column.fill_null("")))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a score of each bucket for each language: embeddings times softmax weights
    bias: np.ndarray
    temperature: float
    log_shares: np.ndarray  # of each bucket in each language
    usual: np.ndarray  # mean log share of each language's texts
    reach: float

    def judge(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each text, and whether it is like texts of any."""
        buckets, firsts = subwords(texts)
        counts = np.maximum(np.diff(firsts), 1)
        means = lambda table: np.stack([runs(column[buckets], firsts) / counts for column in table.T], 1)
        below = (self.usual - means(self.log_shares)).min(1)
        return (softmax((means(self.weights) + self.bias) / self.temperature),
                below <= self.reach * np.sqrt(1 + FEW_RUNS / counts))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(means: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 60,
          rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on texts given as their share of each bucket; a fifth of them calibrates."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(means))
    held, order = order[:len(order) // 5], order[len(order) // 5:]
    embeddings = rng.normal(0, 0.1, (means.shape[1], DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    squares = [np.full_like(p, 1e-8) for p in (embeddings, weights, bias)]
    for _ in range(epochs):
        rng.shuffle(order)
        for batch in np.array_split(order, max(1, len(order) // 32)):
            x = means[batch]
            hidden = x @ embeddings
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            steps = (x.T @ (error @ weights.T), hidden.T @ error, error.sum(0))
            for value, square, step in zip((embeddings, weights, bias), squares, steps):
                square += step * step
                value -= rate * 0.2 * step / np.sqrt(square)
    held = held if len(held) else order
    scores = means[held] @ embeddings @ weights + bias
    truth = np.arange(len(held)), labels[held]
    loss = lambda t: -np.log(softmax(scores / t)[truth] + 1e-12).mean()
    temperature = min((0.25 * 1.2 ** i for i in range(25)), key=loss)
    learned = [order[labels[order] == i] for i in range(len(languages))]
    log_shares = np.stack([np.log(means[own if len(own) else labels == i].mean(0) + UNSEEN)
                           for i, own in enumerate(learned)], 1)
    likeness = (means[held] @ log_shares)[truth]
    usual = np.array([np.median(likeness[labels[held] == i]) if (labels[held] == i).any() else np.median(likeness)
                      for i in range(len(languages))])
    reach = max(LEAST_REACH, REACH * float(np.quantile(usual[labels[held]] - likeness, 0.99)))
    return LanguageModel(languages, embeddings @ weights, bias, temperature, log_shares, usual, reach)


def fit(docs: DataFrame, learnable: F.Column | None = None, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from whole texts of about ``per_language`` documents of each ``lang``.

    Rows outside ``learnable``, or with a null language, are not learned from.
    Without any rows to learn from, everything is undetermined.
    """
    rows = docs if learnable is None else docs.where(learnable)
    picked = saved(sample_per_class(rows.select("doc_id", "lang"), "lang", per_language), "language-sample")

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                buckets, firsts = subwords(lower_texts(batch["text"][start:end]))
                counted = [np.bincount(buckets[a:b], minlength=1 << BUCKET_BITS).astype(np.float32).tobytes()
                           for a, b in zip(firsts[:-1], firsts[1:])]
                yield pa.RecordBatch.from_arrays([batch["lang"][start:end], pa.array(counted)], ["lang", "counts"])

    sample = (docs.select("doc_id", "text").where("text is not null")
              .join(F.broadcast(picked), "doc_id").select("lang", "text")
              .mapInArrow(frugal(shares), "lang string, counts binary").toPandas().sort_values(["lang", "counts"]))
    languages = sorted(set(sample["lang"]))
    if not languages:
        nothing = np.zeros((1 << BUCKET_BITS, 1), np.float32)
        return LanguageModel([UNDETERMINED], nothing, np.zeros(1), 1.0, nothing, np.zeros(1), 0.0)
    counts = np.frombuffer(b"".join(sample["counts"]), np.float32).reshape(-1, 1 << BUCKET_BITS)
    means = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    return train(means, np.searchsorted(languages, sample["lang"].to_numpy(str)), languages)


def judged(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and whether it is rejected for each text."""
    chances, familiar = model.judge(lower_texts(column))
    readable = pc.match_substring_regex(column.fill_null(""), r"\p{L}").to_numpy(False)
    score = np.where(readable, chances.max(1), 0.0)
    found = np.where(readable, np.array(model.languages, object)[chances.argmax(1)], UNDETERMINED)
    return found, score, ~readable | ~familiar


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every whole text.

    Null texts and texts without a letter are ``und`` with score 0 and rejected.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                found, score, rejected = judged(batch["text"][start:end], model)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array(found, pa.string()), pa.array(score), pa.array(rejected)],
                    ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        frugal(identify), f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is not rejected, columns unchanged."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                part = batch.slice(start, end - start)
                yield part.filter(pa.array(~judged(part["text"], model)[2]))

    return docs.mapInArrow(frugal(keep), docs.schema)
