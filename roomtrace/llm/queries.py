"""Corpus jobs over a folder with the tables ``documents``, ``labels`` and ``embeddings``.

Each job applies one operator with its production settings to every document
and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtrace.llm import (byte_bpe, exact_dedup, jaccard_join, language_id, licenses, merkle, mixing, packing,
                           quality_classifier, token_files, toxicity, whitening)
from roomtrace.llm.tables import read_table
from roomtrace.session import new_run_dir

#: Score from which a document counts as label 1.
LEAST_SCORE = 0.7
#: Id that ends each document in token files and sequences.
END_ID = 2
#: Tokens in a training sequence.
SEQUENCE_TOKENS = 1024


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(folds: int, fold: int) -> F.Column:
    """Whether a document lies in the fold that is kept for evaluation; rows without an id do not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def _with_prediction(scores: DataFrame, held_out: F.Column) -> DataFrame:
    extra = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"), *extra)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return exact_dedup.duplicate_report(read_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Digests of each text's byte-level tokens and of the bytes they decode to."""
    ranks = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.encoded(read_table(spark, folder, "documents"), ranks, with_content=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
        F.try_element_at("starts", F.lit(-1)).alias("last_start"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each text, learned from the labels of three folds of four."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(4, 2)
    model = quality_classifier.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return _with_prediction(quality_classifier.scored(docs, model), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text with its evidence, from the labels of two folds of three."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(3, 1)
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return _with_prediction(toxicity.scored(docs, model), held_out)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each text, learned from four folds of five."""
    docs, held_out = read_table(spark, folder, "documents"), _held_out(5, 0)
    found = language_id.identified(docs, language_id.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from each document."""
    return mixing.mixture(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents with similar texts."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each text names."""
    docs = read_table(spark, folder, "documents")
    return licenses.scanned(docs, licenses.build_index(docs))


def token_file_checksums(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place and checksum of each document in token files, as read back from them."""
    path = new_run_dir(spark, "token-files")
    token_files.write_tokens(read_table(spark, folder, "documents"), path,
                             tokenizer or tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings projected on their eight strongest components, each of unit variance."""
    vectors = read_table(spark, folder, "embeddings").where(whitening.usable(F.col("embedding")))
    rows = whitening.indexed(vectors.select("vec_id", whitening.scaled(F.col("embedding")).alias("x")), ["vec_id"])
    return whitening.whitened(rows).select("vec_id", "component", "n", "deviation", "whitened", "explained",
                                           "identity_error")


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, and a check of it after some have been tampered with.

    One document of seven, by the checksum of its id, has one character more in ``n_chars``.
    """
    docs = read_table(spark, folder, "documents")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    tampered = docs.withColumn("n_chars", F.when(chosen, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    siblings = F.array_join(F.transform("proof", lambda step: step["node"]), "")
    return merkle.verified(merkle.manifest(docs), tampered).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024 tokens."""
    pieces = packing.pieces(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"),
                            END_ID, SEQUENCE_TOKENS, with_ids=False)
    return packing.packed(pieces, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
