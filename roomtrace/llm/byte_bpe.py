"""Byte-level BPE encoding with offsets, and decoding.

The tokenizers library works on characters, so every byte stands for one
printable character and the vocabulary is written in those.  Decoding looks up
the bytes of each id.  A character may be split over several tokens: decoding
joins bytes first and reads characters afterwards.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from roomtrace.llm.pieces import byte_characters, encoder, flat, id_lists
from roomtrace.llm.text import frugal, run_of, slices

#: How texts are split before merging, as the vocabulary was made.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes of text whose distinct pieces are encoded together.  Places and decoded
#: bytes take memory as well, so these are fewer than where only ids are made.
SLICE_BYTES = 4 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_of(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges the pairs of tokens whose union has the lowest rank first."""
    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [(written[token[:i]], written[token[i:]])
              for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
              if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={written[t]: r for t, r in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def byte_table(ranks: dict[bytes, int]) -> pa.Array:
    """The bytes of each token, by id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def token_bytes(ids: np.ndarray, table: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``ids`` in one run, and where each token starts in it."""
    return run_of(table.take(pa.array(ids)))


def joined(data: np.ndarray, ends: np.ndarray, lists: pa.ListArray) -> pa.Array:
    """``data`` cut after ``ends``, one value for each of ``lists``; null where the list is."""
    content = pa.Array.from_buffers(
        pa.large_binary(), len(lists),
        [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    return pa.compute.if_else(lists.is_valid(), content, None).cast(pa.binary())


def with_places(doc_ids: pa.Array, ids: pa.ListArray, table: pa.Array, with_content: bool) -> pa.RecordBatch:
    """The rows of `encoded` for these documents and their ids."""
    data, at = token_bytes(ids.values.to_numpy(), table)
    characters = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
    counted = np.concatenate([characters[at[:-1]] - 1, [0]]).astype(np.int32)
    firsts = np.repeat(counted[ids.offsets.to_numpy()[:-1]], np.diff(ids.offsets))
    columns = {"doc_id": doc_ids, "ids": ids,
               "starts": pa.ListArray.from_arrays(ids.offsets, pa.array(counted[:-1] - firsts))}
    if with_content:
        columns["content"] = joined(data, at[ids.offsets.to_numpy()], ids)
    return pa.RecordBatch.from_pydict(columns)


def encoded(docs: DataFrame, ranks_path: str, with_content: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and ``starts``, the character at which each token starts.

    A token that starts inside a character has that character's position.  Texts
    are encoded whole; text that looks like a special token is ordinary text.
    Null and empty texts have no tokens.  ``with_content`` adds ``content``, the
    bytes decoded from the ids as by `decoded`, without a second pass.
    """
    ranks = read_ranks(ranks_path)
    definition, table = tokenizer_of(ranks).to_str(), byte_table(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition, spaced=True)
        for batch in batches:
            for start, end in slices(batch["text"], SLICE_BYTES):
                part = batch.slice(start, end - start)
                all_ids, bounds = own.encode(part["text"])
                for first, last in slices(part["text"]):
                    ids = id_lists(all_ids[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
                    yield with_places(part["doc_id"][first:last], ids, table, with_content)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        frugal(encode), f"doc_id {kind}, ids array<int>, starts array<int>" + ", content binary" * with_content)


def decoded(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with ``content``, the bytes of each row's ``ids``; other columns stay.

    Ids that end inside a character give its first bytes.  Null ids give null.
    """
    table = byte_table(read_ranks(ranks_path))
    names = [c for c in tokens.columns if c != "content"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = max(1, len(batch) * (4 << 20) // max(1, batch["ids"].nbytes))
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                lists = part["ids"]
                values, offsets = flat(lists)
                data, at = token_bytes(values, table)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in names), joined(data, at[offsets], lists)],
                                                 [*names, "content"])

    rows = tokens.select(*names)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(frugal(decode), f"{columns}, content binary")
