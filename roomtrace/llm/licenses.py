"""Licence scans with a positional index of rare licence words.

The index holds notices and key phrases of licences as words with positions.
The licence words of a text, those of the highest IDF first, are looked up in
it.  Every occurrence proposes where in the text a notice would start.  There the
notice's words are matched in order, with a few words more or less between them,
and a notice counts only with its mandatory phrases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.llm.text import ALPHANUMERIC, Texts, frugal, slices

#: Key phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening or central sentences of public licence notices, each with the phrases it must contain.
NOTICES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files to deal in the software without restriction",
            ("permission is hereby granted free of charge", "without restriction")),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without "
            "fee is hereby granted", ("permission to use copy modify",)),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation", ("gnu general public license",)),
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license v 2 0",
              ("mozilla public license",)),
    "apache-2": ("licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license", ("apache license version 2",)),
    "unlicense": ("this is free and unencumbered software released into the public domain",
                  ("released into the public domain",)),
}
#: Share of a notice's words that must be found in order for it to count, and how
#: many words they may lie from their places.
LEAST_MATCH, DRIFT = 0.8, 4


@dataclass
class LicenceIndex:
    """Phrases and notices as numbers of sorted word hashes, and each word's IDF."""

    vocabulary: np.ndarray
    idf: np.ndarray
    phrases: list[tuple[str, np.ndarray]]
    notices: list[tuple[str, np.ndarray, list[np.ndarray]]]
    #: Notices and places in them by word; of each notice so many of its rarest
    #: places that a match holds one of them at least.
    postings: dict[int, list[tuple[int, int]]] = field(init=False)

    def __post_init__(self) -> None:
        self.postings = {}
        for n, (_, notice, _) in enumerate(self.notices):
            for place in self.anchors(notice, len(notice) - math.ceil(LEAST_MATCH * len(notice)) + 1):
                self.postings.setdefault(int(notice[place]), []).append((n, int(place)))

    def anchors(self, words: np.ndarray, count: int) -> np.ndarray:
        """Places of the ``count`` rarest words, the rarest first."""
        return np.lexsort((np.arange(len(words)), -self.idf[words]))[:count]


def _hashes(phrase: str) -> np.ndarray:
    texts = Texts(pa.array([phrase]))
    return texts.hashes(*texts.words(ALPHANUMERIC)[:2])


def vocabulary() -> np.ndarray:
    return np.unique(np.concatenate([_hashes(p) for p in (*PHRASES, *(n for n, _ in NOTICES.values()))]))


def licence_words(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every word of the texts its number in ``known`` or -1; each text's first word."""
    texts = Texts(column, lower=True)
    starts, ends, firsts = texts.words(ALPHANUMERIC)
    hashes = texts.hashes(starts, ends)
    at = np.searchsorted(known, hashes).clip(0, len(known) - 1)
    return np.where(known[at] == hashes, at, -1), firsts


def build_index(docs: DataFrame) -> LicenceIndex:
    """The index with the IDF of its words over all texts of ``docs``."""
    known = vocabulary()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            held[-1] += len(batch)
            for start, end in slices(batch["text"]):
                words, firsts = licence_words(batch["text"][start:end], known)
                owner = np.repeat(np.arange(end - start), np.diff(firsts))[words >= 0]
                pairs = np.unique(owner * len(known) + words[words >= 0])
                held[:-1] += np.bincount(pairs % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], ["word", "docs"])

    found = (docs.select("text").mapInArrow(frugal(count), "word long, docs long")
             .groupBy("word").agg(F.sum("docs").alias("docs")).toPandas())
    held = np.zeros(len(known) + 1)
    held[found["word"]] = found["docs"]
    number = lambda phrase: np.searchsorted(known, _hashes(phrase))
    return LicenceIndex(known, np.log1p(held[-1] / (1 + held[:-1])),
                        [(label, number(p)) for p, label in PHRASES.items()],
                        [(label, number(n), [number(p) for p in keys]) for label, (n, keys) in NOTICES.items()])


def places(words: np.ndarray, firsts: np.ndarray, phrase: np.ndarray, index: LicenceIndex,
           at: dict[int, np.ndarray]) -> np.ndarray:
    """All starts of ``phrase``: from its rarest word outwards, within one text."""
    order = index.anchors(phrase, len(phrase))
    start = at.get(int(phrase[order[0]]), np.zeros(0, np.int64)) - order[0]
    start = start[(start >= 0) & (start + len(phrase) <= len(words))]
    for place in order[1:]:
        start = start[words[start + place] == phrase[place]]
    text = np.searchsorted(firsts, start, side="right") - 1
    return start[start + len(phrase) <= firsts[text + 1]]


def notice_starts(at: dict[int, np.ndarray], index: LicenceIndex) -> dict[int, np.ndarray]:
    """Where each notice may start, from the postings of the texts' licence words, the rarest first."""
    found: dict[int, list[np.ndarray]] = {}
    for word in sorted(at, key=lambda w: -index.idf[w]):
        for notice, place in index.postings.get(word, ()):
            found.setdefault(notice, []).append(at[word] - place)
    return {notice: np.unique(np.concatenate(starts)) for notice, starts in found.items()}


def notice_matches(words: np.ndarray, firsts: np.ndarray, notice: np.ndarray, keys: list[np.ndarray],
                   starts: np.ndarray, index: LicenceIndex, at: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts that hold the notice, and the share of its words found in order.

    Words may be added or missing anywhere, as long as the rest lies within
    DRIFT words of its place.
    """
    middle = np.clip(starts + len(notice) // 2, 0, max(0, len(words) - 1))
    text = np.searchsorted(firsts, middle, side="right") - 1
    low = np.maximum(starts - DRIFT, firsts[text])
    high = np.minimum(starts + len(notice) + DRIFT, firsts[text + 1])
    place = low[:, None] + np.arange(len(notice) + 2 * DRIFT)
    window = np.where(place < high[:, None], words[np.minimum(place, max(0, len(words) - 1))], -1)
    # Longest common subsequence of the notice and each window, a word of the notice at a time.
    common = np.zeros((len(starts), window.shape[1] + 1), np.int64)
    for word in notice:
        common[:, 1:] = np.maximum(common[:, 1:], common[:, :-1] + (window == word))
        common = np.maximum.accumulate(common, axis=1)
    share = common[:, -1] / len(notice)
    good = share >= LEAST_MATCH
    for key in keys:
        found = places(words, firsts, key, index, at)
        after = np.searchsorted(found, low)
        good &= (after < len(found)) & (np.append(found, len(words))[after] <= high - len(key))
    return text[good], share[good]


def scanned(docs: DataFrame, index: LicenceIndex) -> DataFrame:
    """Licences named in every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the key phrases),
    ``first_word`` and ``last_word`` (first and last such place; null without
    one), ``base_labels``, ``labels`` (with those of notices) and ``score`` (1
    with a key phrase, else the best notice's share of matching words, else 0).
    Null and empty texts have no words and no labels.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch["text"]):
                words, firsts = licence_words(batch["text"][start:end], index.vocabulary)
                hits = np.flatnonzero(words >= 0)
                hits = hits[np.argsort(words[hits], kind="stable")]
                numbers, cuts = np.unique(words[hits], return_index=True)
                at = dict(zip(numbers.tolist(), np.split(hits, cuts[1:]))) if len(hits) else {}
                size = end - start
                n, first, last, score = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1), np.zeros(size)
                base, all_labels = [set() for _ in range(size)], [set() for _ in range(size)]
                for label, phrase in index.phrases:
                    for place in places(words, firsts, phrase, index, at):
                        text = int(np.searchsorted(firsts, place, side="right")) - 1
                        place -= firsts[text]
                        n[text] += 1
                        first[text] = place if first[text] < 0 else min(first[text], place)
                        last[text] = max(last[text], place)
                        score[text] = 1
                        base[text].add(label)
                        all_labels[text].add(label)
                for number, starts in notice_starts(at, index).items():
                    label, notice, keys = index.notices[number]
                    for text, share in zip(*notice_matches(words, firsts, notice, keys, starts, index, at)):
                        all_labels[text].add(label)
                        score[text] = max(score[text], share)
                join = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][start:end], pa.array(np.diff(firsts)), pa.array(n),
                     pa.array(first, mask=first < 0), pa.array(last, mask=last < 0), join(base), join(all_labels),
                     pa.array(score)],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        frugal(scan), f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
