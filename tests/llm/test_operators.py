"""Corpus operators against plain Python, on small rows with odd ones among them.

All texts are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomtrace.llm import (byte_bpe, components, exact_dedup, jaccard_join, language_id, licenses, mixing,
                           quality_classifier, token_files, toxicity)
from roomtrace.llm.tables import parted
from roomtrace.llm.text import hash_of

WORDS = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, count int, size string"


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéou", k=rng.randrange(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [None, "", " \n\t ", "one", "One  two", "one two", "one\ttwo\n", "漢字 🙂🙂 ß", "x" * 5000,
             "same line\nsame line\nsame line\nother", "again and again " * 40, "<|endoftext|> a  b\n\n c "]
    base = prose(200)
    for i in range(12):
        words = base.split()
        words[i * 7] = "edited"
        words[i] = "changed"
        texts.append(" ".join(words))
    texts += [prose(rng.randrange(1, 120)) for _ in range(25)] + [base, base, base.upper()]
    return [(i * 3, t, ("en", "de", None)[i % 3], ("b", "a", None, "c")[i % 4], i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(spark, docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        text = re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")
        groups[hashlib.sha256(text.encode()).hexdigest()].append(r[0])
    got = {r.doc_id: r for r in exact_dedup.duplicate_report(docs).collect()}
    for digest, ids in groups.items():
        for i in ids:
            r = got[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(ids), len(ids), i == min(ids), digest)
    repeated = docs.union(docs.limit(4)).union(spark.createDataFrame([(None, "one", None, None, 1, "x")] * 2, SCHEMA))
    report = exact_dedup.duplicate_report(repeated)
    assert report.count() == repeated.count()
    assert report.where("kept").count() == len(groups)
    kept = exact_dedup.deduplicated(repeated)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_report(empty).count() == exact_dedup.deduplicated(empty).count() == 0


def test_byte_bpe_round_trip(docs, rows, empty):
    path = _file("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    own = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r[0]: r[1] or "" for r in rows}
    for r in byte_bpe.decoded(byte_bpe.encoded(docs, path), path).collect():
        assert r.ids == own.encode_ordinary(texts[r.doc_id])
        assert bytes(r.content).decode() == texts[r.doc_id]
        assert r.starts == (own.decode_with_offsets(r.ids)[1] if r.ids else [])
    at_once = byte_bpe.encoded(docs, path, with_content=True)
    assert sorted(map(repr, at_once.collect())) == sorted(
        map(repr, byte_bpe.decoded(byte_bpe.encoded(docs, path), path).collect()))
    assert byte_bpe.encoded(empty, path).count() == 0


def test_token_bytes_take_memory_for_the_bytes_only():
    table = byte_bpe.byte_table({b" a long token": 0, b"b": 1})
    ids = np.tile(np.array([0, 1], np.int32), 100_000)
    held = pa.total_allocated_bytes()
    tracemalloc.start()
    data, at = byte_bpe.token_bytes(ids, table)
    peak = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - held
    tracemalloc.stop()
    assert data.tobytes() == b" a long tokenb" * 100_000
    assert at.tolist()[:3] == [0, 13, 14] and at[-1] == len(data)
    assert peak < 4 * len(data)
    assert [len(x) for x in byte_bpe.token_bytes(ids[:0], table)] == [0, 1]


def test_mixing(docs, rows, empty):
    sizes = {r[0]: len(re.findall(WORDS, r[1] or "")) for r in rows}
    source = {r[0]: r[3] for r in rows}
    total = Counter()
    for i, n in sizes.items():
        total[source[i]] += n
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(total, key=lambda s: (s is None, s)))}
    targets, free = {}, set(total)
    while free:
        level = (1.5 * sum(total.values()) - sum(targets.values())) / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 2 * total[s]}
        targets |= {s: 2 * total[s] for s in full} if full else {s: level * weights[s] for s in free}
        free = free - full if full else set()
    taken, got = Counter(), mixing.mixture(docs).collect()
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (sizes[r.doc_id], total[s]) and r.target == pytest.approx(targets[s])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[s] += r.taken
    for s in total:
        assert abs(taken[s] - targets[s]) <= max(n for i, n in sizes.items() if source[i] == s) / 2
    assert sorted(got) == sorted(mixing.mixture(docs.repartition(5)).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count("text"))).first()[0] == sum(taken.values())
    assert mixing.mixture(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(i, i + 1) for i in range(100, 109)]
    root = {x: x for link in links for x in link}
    for _ in links:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: r for x, r in root.items() if r != x}


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(*(words[k:] for k in range(5)))) if len(words) > 4 else {tuple(words)} - {()}
    root = {i: i for i in sets}
    for _ in range(6):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(root.values())
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_a_family_shares_few_tokens_and_meets_once(spark):
    # Tokens 0 to 39 are in nodes 1 to 3, tokens 40 to 59 in nodes 3 and 4 as well, 100 in one node only.
    held = [(node, token) for node in (1, 2, 3) for token in range(40)]
    held += [(node, token) for node in (3, 4) for token in range(40, 60)] + [(4, 100)]
    first = spark.createDataFrame(held, "node long, token long")
    sizes = spark.createDataFrame([(node, 8) for node in range(1, 5)], "node long, size long")
    shared = jaccard_join.shared_tokens(first, sizes)
    groups = {}
    for r in shared.collect():
        groups.setdefault(r.token, []).append(r.node)
    assert sorted(map(sorted, groups.values())) == [[1, 2, 3], [3, 4]]


def test_parted_rows(spark):
    rows = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("text"))
    wanted = spark.createDataFrame([(i,) for i in range(0, 2000, 7) if i] + [(None,)], "doc_id int")
    stay, others = parted(rows, "doc_id", wanted)
    assert stay.columns == others.columns == rows.columns
    assert stay.count() + others.count() == 2000
    found = {r.doc_id for r in others.collect()}
    assert found >= {r.doc_id for r in wanted.collect()} and len(found) < 300


def test_licences(spark, empty):
    notice = licenses.NOTICES["bsd"][0]
    texts = [None, "", "Under the MIT License. Apache License, Version 2; under the mit license", "under the mit",
             "intro " + notice.replace("source", "SOURCE").replace(" and use", " and  use,") + " end",
             notice.replace("redistribution", "distribution"), "the license under mit the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [tuple(r)[1:] for r in licenses.scanned(docs, licenses.build_index(docs)).orderBy("doc_id").collect()]
    none = (0, None, None, "", "", 0.0)
    assert got[0] == got[1] == (0, *none)
    assert got[2] == (12, 3, 0, 8, "apache-2,mit", "apache-2,mit", 1.0)
    assert got[3][1:] == got[5][1:] == got[6][1:] == none
    assert got[4][1:] == (0, None, None, "", "bsd", 1.0)
    assert licenses.scanned(empty, licenses.build_index(empty)).count() == 0


def test_notices_with_words_more_or_less(spark):
    isc = ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee "
           "is hereby granted")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the Software), to deal in the Software without restriction")
    scattered = isc.replace(" ", " and then some ").replace("to and then some use, and then some copy, and then some",
                                                            "to use, copy,")
    texts = [isc, "intro words " + isc + " by the owner", mit, "", isc.replace("copy, ", ""), scattered, isc[:60], isc]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.labels, round(r.score, 2)) for r in
           licenses.scanned(docs.coalesce(1), licenses.build_index(docs)).orderBy("doc_id").collect()]
    none = ("", 0.0)
    assert got == [("isc", 0.95), ("isc", 0.95), ("mit", 1.0), none, none, none, none, ("isc", 0.95)]


def test_token_files(spark, docs, rows, empty, tmp_path):
    vocabulary = _file("word_bpe_49k.json")
    own = Tokenizer.from_file(vocabulary)
    own.encode_special_tokens = True
    token_files.write_tokens(docs, str(tmp_path / "a"), vocabulary, 2)
    got, before = token_files.with_checksum(token_files.read_tokens(spark, str(tmp_path / "a"))), 0
    for r, (i, text, *_) in zip(got.orderBy("doc_id").collect(), sorted(rows, key=lambda r: r[0])):
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        assert tuple(r) == (i, before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)
    column = pq.ParquetFile(next((tmp_path / "a").glob("*.parquet"))).metadata.row_group(0)
    assert column.column(4).has_offset_index and "RLE_DICTIONARY" in column.column(4).encodings
    token_files.write_tokens(empty, str(tmp_path / "b"), vocabulary, 2)
    assert token_files.read_tokens(spark, str(tmp_path / "b")).count() == 0


def _table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_held_out_accuracy(spark, docs, empty):
    corpus, labels = _table(spark, "documents"), _table(spark, "labels")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    share = lambda scores, truth: (scores.join(labels, "doc_id").where(held & F.col(truth).isNotNull())
                                   .agg(F.avg(((F.col("score") >= 0.7) == (F.col(truth) == 1)).cast("int"))).first()[0])
    quality = quality_classifier.fit(corpus, labels.where(~held))
    assert share(quality_classifier.scored(corpus, quality), "quality") > 0.95
    toxic = toxicity.fit(corpus, labels.where(~held))
    assert share(toxicity.scored(corpus, toxic), "toxic") > 0.93
    language = language_id.fit(corpus, ~held)
    found = language_id.identified(corpus, language).join(corpus.select("doc_id", "lang"), "doc_id").where(held)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language_id.identified(docs, language).collect()}
    assert all((odd[i].lang_pred, odd[i].score, odd[i].rejected) == ("und", 0.0, True) for i in (0, 3, 6))
    assert language_id.recognised(docs, language).columns == docs.columns
    for scores in (quality_classifier.scored(docs, quality), toxicity.scored(docs, toxic)):
        assert scores.where("score between 0 and 1").count() == docs.count()
    no_labels = labels.limit(0)
    for scores in (quality_classifier.scored(empty, quality_classifier.fit(empty, no_labels)),
                   toxicity.scored(empty, toxicity.fit(empty, no_labels)),
                   language_id.identified(empty, language_id.fit(empty))):
        assert scores.count() == 0


def test_rare_terms_find_toxic_examples(spark):
    # Invented: each toxic text has words of its own, which no other toxic text uses.
    text = lambda i, kind: " ".join(f"{kind}{i}x{k}" for k in range(12)) + " and so it went on"
    rows = [(i, text(i, "bad"), 1) for i in range(40)] + [(100 + i, text(i, "good"), 0) for i in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled, labelled.select("doc_id", "toxic"))
    copies = spark.createDataFrame([(1000 + i, t) for i, t, _ in rows[30:50]], "doc_id long, text string")
    for r in toxicity.scored(copies, model).collect():
        example = rows[r.doc_id - 1000 if r.doc_id < 1100 else r.doc_id - 1100 + 40]
        assert r.evidence[0].doc_id == example[0] and r.evidence[0].similarity == pytest.approx(1, abs=1e-5)
        assert r.evidence[0].toxic == example[2]
    same = {r.doc_id: r.score for r in toxicity.scored(copies, model).collect()}
    assert min(s for i, s in same.items() if i < 1100) > max(s for i, s in same.items() if i >= 1100)


def test_similarities_count_unknown_words(spark):
    # Invented words, none longer than a word beginning, so that terms are words.
    rng = random.Random(3)
    words = lambda start, n: [f"{start}{rng.randrange(60)}" for _ in range(n)]
    rows = [(i, " ".join(words("a", 12) + words("b" if i % 4 else "c", 6)), int(i % 4 == 0)) for i in range(80)]
    texts = [(500 + i, " ".join(words("a", 9) + words("new", 3 * i)), None) for i in range(12)]
    docs = spark.createDataFrame(rows + texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    holders = Counter(w for _, text, _ in rows + texts for w in set(text.split()))
    known = dict(zip(model.vocabulary.tolist(), model.idf))
    shared = Counter()
    for w, n in holders.items():
        if hash_of(w) not in known:
            shared[hash_of(w) % toxicity.OTHER_TERMS] += n

    def vector(text):
        found = {w: (1 + math.log(n)) * known.get(hash_of(w), math.log1p(
            92 / (1 + shared[hash_of(w) % toxicity.OTHER_TERMS]))) for w, n in Counter(text.split()).items()}
        length = math.sqrt(sum(x * x for x in found.values()))
        return {w: x / length for w, x in found.items()}

    examples = {i: vector(text) for i, text, _ in rows}
    for r in toxicity.scored(docs.where("toxic is null"), model).collect():
        query = vector(texts[r.doc_id - 500][1])
        cosine = {i: sum(x * query.get(w, 0) for w, x in v.items()) for i, v in examples.items()}
        nearest = sorted((c for c in cosine.values() if c > 0), reverse=True)[:toxicity.NEIGHBOURS]
        assert [e.similarity for e in r.evidence] == pytest.approx(nearest, abs=1e-5)
        assert all(e.similarity == pytest.approx(cosine[e.doc_id], abs=1e-5) for e in r.evidence)


def test_unlearned_language_is_rejected(spark):
    corpus = _table(spark, "documents")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    for learned in (("de", "en"), ("de", "en", "fr")):
        model = language_id.fit(corpus, ~held & F.col("lang").isin(*learned))
        found = language_id.identified(corpus, model).join(corpus.select("doc_id", "lang"), "doc_id").where(held)
        share = {r.lang: r.share for r in found.groupBy("lang").agg(F.avg(F.col("rejected").cast("int")).alias("share"))
                 .collect()}
        assert all(share[x] < 0.02 if x in learned else share[x] > 0.95 for x in ("de", "en", "fr", "es")), share


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    dense = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    owner, term = np.nonzero(dense)
    index = toxicity.BlockIndex(300, 12, owner, term, dense[owner, term])
    for query in dense[:60]:
        at = np.flatnonzero(query)
        if len(at):
            assert index.nearest(at, query[at], 9)[1] == pytest.approx(np.sort(dense @ query)[::-1][:9])
