"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents and gaps are kept in order of size, and a superstep matches all
documents of one length at once, from the longest down: each takes its
successor gap, the smallest one that holds it.  Documents that want the same
gap are served by rank, the rest take the next gap or open new sequences, and
the gaps shrink by what they took.

Documents of one length are interchangeable until they are ranked, and so are
gaps of one size.  The supersteps therefore exchange runs (a length and how many
there are), of which there are at most as many as a sequence has tokens,
however large the corpus is.  The documents themselves are ranked by a
distributed range sort and look up their place by rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.llm.batches import pieces as slices
from logosift.llm.tokens import ChunkEncoder, vocabulary
from logosift.operators.ordering import with_global_rank
from logosift.session import discard, materialize, ship_package

END_ID = 1
SEQUENCE_TOKENS = 4096


def best_fit_runs(lengths: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Places for ``lengths`` (documents of each length), taken in order of falling length.

    Returns (first_rank, first_sequence, offset) of each run of consecutive
    ranks that go to consecutive sequences, and the number of sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences [first, last) with that much room
    sizes: list[int] = []
    runs, rank, opened = [], 0, 0

    def add(size: int, first: int, last: int) -> None:
        if size and first < last:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, last))

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                add(capacity, opened, opened + new)
                opened += new
                continue
            size = sizes[at]
            first, last = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            taken = min(left, last - first)
            runs.append((rank, first, capacity - size))
            rank, left = rank + taken, left - taken
            add(size, first + taken, last)
            add(size - length, first, first + taken)
    table = np.array(runs, dtype=np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2], opened


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each document, cut only where it is longer than a sequence.

    A document is its text's ids and an end mark; a null or empty text is the
    end mark alone.  ``with_ids`` adds the ids themselves.
    """
    ship_package(docs.sparkSession)
    with open(vocabulary_path or vocabulary(None, "word_bpe_49k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file: fixed size
    end = END_ID.to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def tokenize(batches):
        encoder = ChunkEncoder(shared.value)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, np.int32)) if with_ids else row)
            columns = list(zip(*rows)) if rows else [()] * len(names)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tokenize, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity`` tokens without gaps.

    Needs the columns doc_id, piece and length, lengths from 1 to ``capacity``;
    other columns stay, unless they have the names of the two new ones.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset").withColumn("_shorter", -F.col("length")), "pieces")
    # One row for each length: at most ``capacity``.
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    first_rank, first_sequence, offset, _ = best_fit_runs(lengths, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast((first_rank, first_sequence, offset))

    def place(ranks: pa.Array) -> pa.Array:
        firsts, sequences, offsets = shared.value
        rank = ranks.to_numpy(zero_copy_only=False) - 1
        at = np.searchsorted(firsts, rank, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + rank - firsts[at]), pa.array(offsets[at])],
                                          ["sequence_id", "offset"])
    ranked = with_global_rank(pieces, ["_shorter", "doc_id", "piece"], "_rank")
    discard(pieces)
    placed = ranked.withColumn("_place", F.arrow_udf(place, "sequence_id long, offset long")(F.col("_rank")))
    return placed.select(*[c for c in pieces.columns if c != "_shorter"], "_place.sequence_id", "_place.offset")
