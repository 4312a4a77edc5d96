"""Toxicity by votes of the most similar labelled documents.

Labelled documents are indexed by TF-IDF vectors over all their words and word
beginnings.  The more a term tells toxic documents from others, the more its
weight is raised; no term is left out.  Terms that only other texts use count in
those texts' lengths.  A text is compared with every labelled
document roughly, and with those that can be among its nearest ones exactly.
Their votes, weighted by similarity, give a calibrated score.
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
from roomtrace.llm.text import ALPHANUMERIC, Texts, frugal, mixed, slices

#: Labelled documents of each class in the index, at most (about), and neighbours that vote.
PER_CLASS, NEIGHBOURS = 4000, 15
#: A term's weight doubles when its share among toxic documents exceeds that
#: among others by as many standard errors.
DOUBLED_AT = 3.0
#: Bytes of a word beginning.
BEGINNING = 5
#: Terms that no labelled document uses share this many counts of documents (a power
#: of two), so the table has one size for any corpus.
OTHER_TERMS = 1 << 18
#: Terms in the dense block, texts compared at once, and the most that a rough cosine may be off.
COMMON_TERMS, TEXTS_AT_ONCE, ROUGHNESS = 1024, 64, 1e-5


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of each text, and the text's number for each."""
    texts = Texts(pc.utf8_lower(column.fill_null("")))
    starts, ends, firsts = texts.words(ALPHANUMERIC)
    owner = np.repeat(np.arange(len(column)), np.diff(firsts))
    long = ends - starts > BEGINNING
    begun = mixed(texts.hashes(starts[long], starts[long] + BEGINNING), 1)
    return np.concatenate([texts.hashes(starts, ends), begun]), np.concatenate([owner, owner[long]])


def families(column: pa.Array) -> np.ndarray:
    """The smallest hash of three words in a row of each text, which near copies mostly share."""
    texts = Texts(column)
    starts, ends, firsts = texts.words()
    h = np.append(texts.hashes(starts, ends), np.zeros(3, np.uint64))
    rows = mixed(h[:-2] + np.uint64(3) * h[1:-1] + np.uint64(5) * h[2:])
    return np.array([rows[a:max(a + 1, b - 2)].min() for a, b in zip(firsts, firsts[1:])], np.uint64).view(np.int64)


def counted(column: pa.Array, vocabulary: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """(text, term, occurrences) of the terms of a sorted vocabulary, by text and term, and of all others.

    The others come once for each text too, but are numbered by the count they share.
    """
    hashes, owner = terms(column)
    hit = np.zeros(len(hashes), bool)
    known = (np.zeros(0, np.int64),) * 3
    if len(vocabulary):
        at = np.searchsorted(vocabulary, hashes).clip(0, len(vocabulary) - 1)
        hit = vocabulary[at] == hashes
        keys, count = np.unique(owner[hit] * len(vocabulary) + at[hit], return_counts=True)
        known = keys // len(vocabulary), keys % len(vocabulary), count
    hashes, owner = hashes[~hit], owner[~hit]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    firsts = np.flatnonzero(new)
    others = (hashes[firsts] % np.uint64(OTHER_TERMS)).astype(np.int64)
    return known, (owner[firsts], others, np.diff(firsts, append=len(hashes)))


def weighed(owner: np.ndarray, term: np.ndarray, count: np.ndarray, idf: np.ndarray,
            others: tuple[np.ndarray, ...] | None = None, other_idf: np.ndarray | None = None) -> np.ndarray:
    """TF-IDF weights, each text's vector of length 1 together with its ``others``."""
    weight = (1 + np.log(count)) * idf[term]
    texts = 1 + owner.max(initial=0)
    squares = np.bincount(owner, weights=weight ** 2, minlength=texts)
    if others is not None:
        text, number, times = others
        squares = squares + np.bincount(text, weights=((1 + np.log(times)) * other_idf[number]) ** 2, minlength=texts)[:texts]
    return weight / np.sqrt(squares)[owner]


def ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    return np.repeat(firsts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class BlockIndex:
    """TF-IDF vectors by term, those of the commonest terms as one dense block by document."""

    def __init__(self, size: int, vocabulary: int, owner: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        self.size = size
        order = np.lexsort((owner, term))
        self.owners, self.posted = owner[order].astype(np.int32), weight[order].astype(np.float32)
        self.term_firsts = np.searchsorted(term[order], np.arange(vocabulary + 1))
        common = np.argsort(-np.diff(self.term_firsts), kind="stable")[:COMMON_TERMS]
        self.column = np.full(vocabulary, -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.block = np.zeros((size, len(common)), np.float32)
        dense = self.column[term] >= 0
        self.block[owner[dense], self.column[term[dense]]] = weight[dense]

    def parts(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's weights of the common terms, and what the other terms add to its cosine with each document."""
        column = self.column[term]
        common, rare = column >= 0, column < 0
        queries = np.zeros((texts, self.block.shape[1]))
        queries[text[common], column[common]] = weight[common]
        firsts = self.term_firsts[term[rare]]
        lengths = self.term_firsts[term[rare] + 1] - firsts
        at = ranges(firsts, lengths)
        sums = np.bincount(np.repeat(text[rare] * self.size, lengths) + self.owners[at],
                           np.repeat(weight[rare], lengths) * self.posted[at], texts * self.size)
        return queries, sums.reshape(texts, self.size)

    def neighbours(self, cuts: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int,
                   leave_own: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` most similar documents with a cosine over 0, ties by number.

        Text ``i`` has the terms from ``cuts[i]`` to ``cuts[i + 1]``.  With
        ``leave_own``, the texts are the documents, and none is its own neighbour.
        Rough cosines choose the documents whose cosines are then taken in full precision.
        """
        for start in range(0, len(cuts) - 1, TEXTS_AT_ONCE):
            own = cuts[start:start + TEXTS_AT_ONCE + 1]
            part = slice(own[0], own[-1])
            text = np.repeat(np.arange(len(own) - 1), np.diff(own))
            queries, rare = self.parts(text, term[part], weight[part], len(own) - 1)
            rough = queries.astype(np.float32) @ self.block.T + rare.astype(np.float32)
            if leave_own:
                rough[np.arange(len(rough)), start + np.arange(len(rough))] = 0
            least = np.partition(rough, -k, 1)[:, -k] if self.size > k else np.zeros(len(rough))
            for row, query, others, low in zip(rough, queries, rare, least):
                found = np.flatnonzero((row > 0) & (row >= low - ROUGHNESS))
                cosine = others[found] + (self.block[found] * query).sum(1)
                order = np.lexsort((found, -cosine.round(9)))[:k]
                yield found[order], cosine[order]

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of one text."""
        return next(self.neighbours(np.array([0, len(term)]), term, weight, k))


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray
    idf: np.ndarray
    other_idf: np.ndarray
    index: BlockIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    slope: float = 4.0
    shift: float = -2.0
    without_terms: float = 0.0

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """Share of toxic neighbours; the closest count most, a copy as much as many others."""
        weight = cosine ** 2 / (1.05 - cosine ** 2)
        return float((weight * self.toxic[near]).sum() / weight.sum())

    def score(self, vote: np.ndarray | float) -> np.ndarray | float:
        return 1 / (1 + np.exp(-(self.slope * vote + self.shift)))

    def calibrate(self, owner: np.ndarray, term: np.ndarray, weight: np.ndarray, stands_for: np.ndarray) -> None:
        """Fit the score to the votes on each labelled document by the others."""
        cuts = np.searchsorted(owner, np.arange(len(self.toxic) + 1))
        votes = np.full(len(self.toxic), np.nan)
        for i, (near, cosine) in enumerate(self.index.neighbours(cuts, term, weight, NEIGHBOURS, leave_own=True)):
            if len(near):
                votes[i] = self.vote(near, cosine)
        plain = np.isnan(votes)
        total = stands_for[plain].sum()
        self.without_terms = float((stands_for * self.toxic)[plain].sum() / total) if total else 0.0
        x, y, w = votes[~plain], self.toxic[~plain], stands_for[~plain]
        if not len(x):
            return
        # A vote of all and of none of the neighbours, as one more document each, keeps the fit finite.
        x, y, w = np.append(x, [0, 1]), np.append(y, [0, 1]), np.append(w, [1, 1]) / (w.sum() + 2)
        inputs, fitted = np.column_stack([x, np.ones_like(x)]), np.array([self.slope, self.shift])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
            curve = (inputs * (w * p * (1 - p))[:, None]).T @ inputs + 1e-4 * np.eye(2)
            fitted = fitted - np.linalg.solve(curve, inputs.T @ (w * (p - y)) + 1e-4 * fitted)
        self.slope, self.shift = map(float, fitted)


def raised(bad: np.ndarray, good: np.ndarray, all_bad: int, all_good: int) -> np.ndarray:
    """Factors from 1 for the weights of terms that so many toxic and other documents use.

    One toxic document less is counted, as a term of a single one tells nothing.
    """
    all_bad, all_good = max(1, all_bad), max(1, all_good)
    share = np.minimum((bad + good) / (all_bad + all_good), 1)
    deviation = (((bad - 1) / all_bad - good / all_good)
                 / np.sqrt(share * (1 - share) * (1 / all_bad + 1 / all_good) + 1e-12))
    return 1 + (np.maximum(deviation, 0) / DOUBLED_AT) ** 2


def _sample_terms(sample: DataFrame) -> DataFrame:
    """Each term once for each label and family of near copies that uses it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                hashes, owner = terms(batch["text"][start:end])
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[new].view(np.int64)), batch["toxic"][start:end].take(pa.array(owner[new])),
                     pa.array(families(batch["text"][start:end])[owner[new]])],
                    ["term", "toxic", "family"])

    return sample.select("text", "toxic").mapInArrow(frugal(read), "term long, toxic int, family long").distinct()


def _document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents of the whole table that hold each term, those of all other terms, and all documents."""
    known_terms = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(known_terms + OTHER_TERMS + 1, np.int64)
        for batch in batches:
            held[-1] += len(batch)
            for start, end in slices(batch["text"]):
                known, others = counted(batch["text"][start:end], vocabulary)
                held[:known_terms] += np.bincount(known[1], minlength=known_terms)
                held[known_terms:-1] += np.bincount(others[1], minlength=OTHER_TERMS)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["term", "docs"])

    found = (docs.select("text").mapInArrow(frugal(count), "term long, docs long")
             .groupBy("term").agg(F.sum("docs").alias("docs")).toArrow())
    out = np.zeros(known_terms + OTHER_TERMS + 1)
    out[found["term"].to_numpy()] = found["docs"].to_numpy()
    return out[:known_terms], out[known_terms:-1], int(out[-1])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Index about ``per_class`` labelled documents of each class; null labels are left out."""
    picked = sample_per_class(labels.select("doc_id", F.col("toxic").cast("int")), "toxic", per_class)
    totals = {r["toxic"]: r["count"] for r in
              labels.where("toxic is not null").groupBy(F.col("toxic").cast("int").alias("toxic")).count().collect()}
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(saved(picked, "toxicity-ids")), "doc_id"),
                   "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    found = (_sample_terms(sample).groupBy("term")
             .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).toArrow())
    vocabulary = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary = vocabulary[order]
    held, others_held, all_docs = _document_frequencies(docs, vocabulary)
    idf = np.log1p(all_docs / (1 + held)) * raised(
        found["bad"].to_numpy()[order], found["good"].to_numpy()[order], bad, good)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, term, count = counted(batch["text"], vocabulary)[0]
            cuts = np.searchsorted(owner, np.arange(len(batch) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["toxic"],
                 *(pa.array([v[a:b] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64())) for v in (term, count))],
                ["doc_id", "toxic", "terms", "counts"])

    rows = sample.mapInArrow(frugal(vectors), "doc_id long, toxic int, terms array<long>, counts array<long>").toArrow()
    rows = rows.take(np.argsort(rows["doc_id"].to_numpy(), kind="stable"))
    owner = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["terms"]).to_numpy())
    term, count = (pc.list_flatten(rows[c]).to_numpy() for c in ("terms", "counts"))
    weight = weighed(owner, term, count, idf)
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    model = ToxicityModel(vocabulary, idf, np.log1p(all_docs / (1 + others_held)),
                          BlockIndex(len(rows), len(vocabulary), owner, term, weight),
                          rows["doc_id"].to_numpy(), toxic)
    model.calibrate(owner, term, weight, np.array([totals[t] / sizes[t] for t in toxic], float))
    return model


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``evidence``: the voting documents, nearest first.

    A text that shares no term with a labelled one, so any null or empty one, has
    no evidence and the share of toxic documents among labelled ones without any.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                (owner, term, count), others = counted(batch["text"][start:end], model.vocabulary)
                weight = weighed(owner, term, count, model.idf, others, model.other_idf)
                found, evidence = np.full(end - start, model.without_terms), [[] for _ in range(end - start)]
                cuts = np.searchsorted(owner, np.arange(end - start + 1))
                for i, (near, cosine) in enumerate(model.index.neighbours(cuts, term, weight, NEIGHBOURS)):
                    if len(near):
                        found[i] = model.score(model.vote(near, cosine))
                        evidence[i] = [{"doc_id": int(model.doc_ids[n]), "similarity": float(c),
                                        "toxic": int(model.toxic[n])} for n, c in zip(near, cosine)]
                kind = pa.list_(pa.struct({"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.int32()}))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array(found), pa.array(evidence, kind)],
                    ["doc_id", "score", "evidence"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        frugal(score), f"doc_id {kind}, score double, "
               "evidence array<struct<doc_id: long, similarity: double, toxic: int>>")
