"""Best-fit packing of documents into training sequences of a set length.

The longest documents go first, and each goes to the fullest sequence that
still has room for it.  Lengths are whole numbers up to the capacity, so
documents of one length are alike, and so are sequences with the same room
left.  A step takes all documents of one length at once: it sweeps the gaps from
the smallest that holds one upwards, and the first documents by rank fill the
first gaps by rank.  Then the gaps shrink and the next length follows.

Spark counts and ranks the documents of each length and puts every one in its
place.  The sweeps between need only the counts, one per length, so their size
depends on the capacity and not on the corpus.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtrace.llm.pieces import SLICE_BYTES, encoder, id_lists, with_end
from roomtrace.llm.tables import saved
from roomtrace.llm.text import frugal, slices
from roomtrace.operators.ordered import running_totals

_RANK_BITS = 44


def cut(offsets: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents into pieces of ``capacity`` tokens, a shorter one first.

    ``offsets`` has the documents' bounds in a run of tokens.  The result has
    each piece's document, its number there and the token where it starts.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), counts)
    piece = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    end = offsets[1:][doc] - (counts[doc] - 1 - piece) * capacity
    return doc, piece, np.maximum(end - capacity, offsets[doc])


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    Every whole text is encoded by a byte-level vocabulary that keeps case, then
    ``end_id`` is added.  Only documents of more than ``capacity`` tokens are
    cut.  ``start`` counts the document's tokens before the piece; ``ids_crc32``
    is the checksum of the ids as 32-bit integers.  Null and empty texts have
    only the end id.  Repeated rows are documents of their own.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition, spaced=True)
        for batch in batches:
            for first, last in slices(batch["text"], SLICE_BYTES):
                values, offsets = with_end(*own.encode(batch["text"][first:last]), end_id)
                doc, piece, starts = cut(offsets, capacity)
                bounds = np.append(starts, len(values))
                data = memoryview(values.astype("<i4", copy=False)).cast("B")
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = {"doc_id": batch["doc_id"][first:last].take(pa.array(doc)),
                           "piece": pa.array(piece, pa.int32()), "start": pa.array(starts - offsets[doc]),
                           "length": pa.array(np.diff(bounds)), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["ids"] = id_lists(values, bounds)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        frugal(encode), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def best_fit(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go, given how many there are.

    Rows of (length, rank, each, room, sequence), by length and rank: from this
    rank on, ``each`` documents at a time go to one sequence and the next ones to
    the sequence after it, the first being ``sequence``, and all these have
    ``room`` tokens left before.  Runs of like sequences are kept together, so
    there are some rows for each length however many documents there are.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence and number of them
    steps, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        for room in [*sorted(room for room in gaps if room >= length), capacity]:
            each = room // length
            if room == capacity and rank < total:
                needed = -(-(total - rank) // each)
                gaps[room].append((opened, needed))
                opened += needed
            runs = gaps.pop(room, [])
            while runs and rank < total:
                first, number = runs.pop()
                steps.append((length, rank, each, room, first))
                full = min(number, (total - rank) // each)
                rest = min(total - rank - full * each, each) if full < number else 0
                for begin, many, taken in ((first, full, each), (first + full, int(rest > 0), rest)):
                    if many and room > taken * length:
                        gaps[room - taken * length].append((begin, many))
                rank += full * each + rest
                used = full + (rest > 0)
                if used < number:
                    runs.append((first + used, number - used))
            if runs:
                gaps[room] = runs
            if rank == total:
                break
    return np.array(sorted(steps), np.int64).reshape(-1, 5)


def packed(rows: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``rows`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity`` tokens.

    ``length`` is from 1 to ``capacity``.  Rows of one length take their places
    by ``order``.  Each sequence is filled from offset 0 without a gap.
    """
    rows = saved(rows, "pieces")
    counts = {length: n for length, n in rows.groupBy("length").count().collect()}
    length, rank, each, room, sequence = best_fit(counts, capacity).T
    keys = (length << _RANK_BITS) + rank
    ranked = running_totals(rows, ["length"], list(order), {"rank": F.lit(1).cast("long")})
    names = rows.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, place = batch["length"].to_numpy(), batch["rank"].to_numpy() - 1
            step = np.searchsorted(keys, (own << _RANK_BITS) + place, side="right") - 1
            behind, inside = np.divmod(place - rank[step], each[step])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(sequence[step] + behind),
                 pa.array(capacity - room[step] + inside * own)], [*names, "sequence_id", "offset"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return ranked.select(*names, "rank").mapInArrow(frugal(place), f"{columns}, sequence_id long, offset long")


def sequences(places: DataFrame) -> DataFrame:
    """``sequence_id``, its ``ids`` and ``starts``, where each document's piece begins in it."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return (places.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts")))
