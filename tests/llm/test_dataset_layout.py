"""Token pieces, packing, manifests, whitening and whole corpus jobs against plain Python.

All texts, ids and vectors are made up for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roomtrace.llm import merkle, packing, queries, whitening
from roomtrace.llm.pieces import encoder
from tests.support import data_dir

PARTS = ["a", "B", "é", "ß", "漢", "の", " ", "  ", "\n", "\n\n", "\t", " ", "　", " ", "\u0085", "\x1c", ".",
         ",", "'s", "'t", "'", "|", "<|endoftext|>", "<|startoftext|>", "12", "word", "Don't", "́", "‍", "🙂", "\r\n"]


def _definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _library(name):
    tokenizer = Tokenizer.from_str(_definition(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name, spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_pieces_have_the_texts_tokens(name, spaced):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(20_000)] + [None, "x" * 100_000]
    ids, bounds = encoder(_definition(name), spaced).encode(pa.array(texts))
    want = [found.ids for found in _library(name).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == want


def _sequences_by_turns(lengths, capacity):
    """Best fit, one document after the other, longest first."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - length)
    return len(room)


def test_best_fit_steps_equal_single_placements():
    rng = random.Random(2)
    for capacity in (1, 7, 50):
        for _ in range(60):
            lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 80))]
            counts = {n: lengths.count(n) for n in set(lengths)}
            steps = packing.best_fit(counts, capacity)
            used = defaultdict(list)
            for i, (length, rank, each, room, sequence) in enumerate(steps.tolist()):
                last = i + 1 == len(steps) or steps[i + 1][0] != length
                for k in range((counts[length] if last else int(steps[i + 1][1])) - rank):
                    start = capacity - room + k % each * length
                    used[sequence + k // each].append((start, start + length))
            for parts in map(sorted, used.values()):
                assert [0, *(end for _, end in parts)] == [*(start for start, _ in parts), parts[-1][1]]
                assert parts[-1][1] <= capacity
            assert sum(map(len, used.values())) == len(lengths)
            assert len(used) == _sequences_by_turns(lengths, capacity)


def test_sequences_hold_every_document(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma.", "delta"], k=rng.choice([0, 1, 3, 9, 40, 170]))) for _ in range(300)]
    rows = [(i, t, i, "x") for i, t in enumerate([*texts, None, "", "beta", "beta"])] + [(0, "again", 1, "y"), (None, "lost", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, `rank` string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    places = packing.packed(packing.pieces(docs, path, 2, 64), 64)
    library, want, got = _library("byte_bpe_50k.json"), defaultdict(list), defaultdict(list)
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 64 or 64
        want[i] += [ids[:first], *(ids[k:k + 64] for k in range(first, len(ids), 64))]
    held = {r.sequence_id: r for r in packing.sequences(places).collect()}
    assert all(len(r.ids) <= 64 and r.starts[0] == 0 for r in held.values())
    for r in places.collect():
        part = held[r.sequence_id].ids[r.offset:r.offset + r.length]
        assert part == r.ids and r.offset in held[r.sequence_id].starts
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        got[r.doc_id].append(part)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    assert sum(len(r.ids) for r in held.values()) == sum(len(p) for v in want.values() for p in v)
    assert packing.packed(packing.pieces(docs.limit(0), path, 2, 64), 64).count() == 0


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def test_manifest_equals_a_tree_built_level_by_level(spark):
    ids = [*range(-40, 1100), 10**12, 2**62, *range(70_000, 70_050)]
    rows = [(i, None if i % 5 == 0 else f"text é {i}", ("en", "de", None)[0 if i > 40 else i % 3], "src", i % 7 or None)
            for i in ids] + [(3, "text of a row that shares an id", "xx", "src", 1), (None, "no id", "en", "src", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema).withColumn("rank", F.lit("taken"))
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for i, text, lang, source, n in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        groups[lang].append((i, _digest("".join(map(written, (i, source, lang, n, text))))))
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: _levels([leaf for _, leaf in groups[g]]) for g in order}
    top = _levels([trees[g][-1][0] for g in order])
    proofs = merkle.manifest(docs)
    got = {(r.doc_id, r.leaf): r for r in proofs.collect()}
    assert len(got) == len(rows) - 1
    for place, g in enumerate(order):
        for k, own in enumerate(groups[g]):
            siblings = [level[(k >> h) ^ 1] for h, level in enumerate(trees[g][:-1]) if (k >> h) ^ 1 < len(level)]
            siblings += [level[(place >> h) ^ 1] for h, level in enumerate(top[:-1]) if (place >> h) ^ 1 < len(level)]
            r = got[own]
            assert (r.subroot, r.root) == (trees[g][-1][0], top[-1][0])
            assert [step.node for step in r.proof if step.node] == siblings
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 700, "other").otherwise(F.col("text"))).where("doc_id != 800")
    checked = merkle.verified(proofs.where("doc_id > 40"), changed)
    assert {r.doc_id for r in checked.where("not verified").collect()} == {700, 800}
    twice = merkle.manifest(docs.where("doc_id < 50").unionByName(docs.where("doc_id < 50")))
    assert twice.select("root").distinct().collect() == merkle.manifest(docs.where("doc_id < 50")).select("root").distinct().collect()
    assert merkle.manifest(docs.limit(0)).count() == 0


def _whitened(spark, vectors):
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<float>")
    rows = rows.where(whitening.usable(F.col("v"))).select("vec_id", whitening.scaled(F.col("v")).alias("x"))
    return whitening.whitened(whitening.indexed(rows, ["vec_id"]), components=3).collect()


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(2500, 5)) @ rng.normal(size=(5, 5))).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    got = _whitened(spark, vectors + odd + vectors[:3])
    x = np.floor(1024 * np.array(vectors + vectors[:3])).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1] / np.sqrt(variances[::-1])
    place = {k: k if k < 2500 else k - len(odd) for k in {r.vec_id for r in got}}
    assert len(got) == 3 * n and {r.n for r in got} == {n}
    assert max(abs(abs(r.whitened) - abs(want[place[r.vec_id], r.component - 1])) for r in got) < 1e-8
    assert all(r.deviation == int(((n * x[place[r.vec_id]] - x.sum(0)) ** 2).sum()) for r in got)
    assert {(r.component, round(r.explained, 9)) for r in got} == {
        (k + 1, round(variances[::-1][k] / variances.sum(), 9)) for k in range(3)}
    assert got[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    got = _whitened(spark, [[1.0, 2.0]] * 4)
    assert len(got) == 8 and {(r.whitened, r.explained, r.deviation) for r in got} == {(None, None, 0)}
    assert _whitened(spark, [None, [float("nan")]]) == []


def test_corpus_pipeline_keeps_one_of_each_text(spark):
    folder = data_dir("sf0.001")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    result = corpus_pipeline.run(spark, folder).collect()
    assert len(result) > len(docs) / 4
    assert all(bytes(r.content).decode() == docs[r.doc_id] for r in result)
    ids = {r.doc_id for r in result}
    assert len({" ".join(docs[i].split()) for i in ids}) == len(ids)


def test_jobs_return_a_row_for_each_document(spark):
    folder = data_dir("odd")
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    for job in (queries.byte_tokens, queries.quality_scores, queries.languages, queries.token_file_checksums,
                queries.manifest_audit):
        assert sorted(r.doc_id for r in job(spark, folder).collect()) == ids, job.__name__
    assert sorted({r.doc_id for r in queries.packed_sequences(spark, folder).collect()}) == ids
