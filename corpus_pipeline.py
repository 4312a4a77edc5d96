"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last returns tokens.  ``run`` writes every stage's result
to the shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtrace.llm import byte_bpe, exact_dedup, jaccard_join, language_id, mixing
from roomtrace.llm.queries import tokenizer_file
from roomtrace.llm.tables import read_table, saved


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the corpus is labelled with."""
    return language_id.recognised(docs, language_id.fit(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.deduplicated(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return jaccard_join.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; a document may come out twice."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``ids``, ``starts`` (characters) and ``content``, the bytes decoded from the ids."""
    return byte_bpe.encoded(docs, tokenizer_file("byte_bpe_50k.tiktoken"), with_content=True)


STAGES = [("language", language), ("exact copies", exact_copies), ("near copies", near_copies),
          ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
