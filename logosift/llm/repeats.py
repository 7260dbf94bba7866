"""Removal of passages that other documents have too, by hashing lines and sentences.

Texts are cut into units at line ends and sentence ends.  Each unit is normalised and
hashed once, and equal hashes are grouped over the whole corpus.  The earliest
occurrence, by doc_id and then place in the text, always stays.  In other places
neighbouring repeated units are joined, and a stretch is removed if it is long
enough to be a passage; a repeated sentence on its own stays.  The offsets of what was
removed refer to the original text.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.llm.batches import pieces
from logosift.session import discard, materialize, ship_package

MIN_WORDS = 20
CHARS_PER_WORD = 3  # in scripts that put no spaces between words
COMMON = 1000
_BORDER = re.compile(r"(?:\s*\n\s*)|(?<=[.!?])\s+")
_PHRASED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"  # Thai, Lao, Burmese and Khmer put spaces between phrases
_UNSPACED = re.compile(f"[{_PHRASED}\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: The same borders, and those of scripts without spaces between words.
_ANY_BORDER = re.compile(_BORDER.pattern + rf"|(?<=[。！？｡])(?![」』])\s*|(?<=[。！？｡][」』])\s*|(?<=[{_PHRASED}])\s+")


def units(text: str) -> list[tuple[int, int]]:
    """(start, end) of each line or sentence of ``text``, without the white space between them."""
    found, at = [], 0
    for border in (_BORDER if text.isascii() else _ANY_BORDER).finditer(text):
        if border.start() > at:
            found.append((at, border.start()))
        at = border.end()
    if at < len(text):
        found.append((at, len(text)))
    return found


def plain(unit: str) -> str:
    """A unit without differences in case and white space."""
    return " ".join(unit.lower().split())


def _words(unit: str) -> int:
    found = len(unit.split())
    return found if unit.isascii() else found + len(_UNSPACED.findall(unit)) // CHARS_PER_WORD


def cut(text: str, repeated: list[int], min_words: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without the stretches of at least ``min_words`` words made of the units numbered in ``repeated``.

    Returns the offsets of what was removed as well.
    """
    places = units(text)
    stretches: list[list[int]] = []  # start, end, words and last unit of each
    for i in sorted(repeated):
        start, end = places[i]
        if stretches and stretches[-1][3] == i - 1:
            stretches[-1][1:] = end, stretches[-1][2] + _words(text[start:end]), i
        else:
            stretches.append([start, end, _words(text[start:end]), i])
    gone = [(start, end) for start, end, words, _ in stretches if words >= min_words]
    kept, at = [], 0
    for start, end in gone:
        kept.append(text[at:start])
        at = end
        while at < len(text) and text[at].isspace():
            at += 1
    return "".join(kept) + text[at:], gone


def _hashed_units(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, unit, digest) for each unit of ``docs``."""
    def split(batches):
        for batch in pieces(batches, "text"):
            counts, numbers, digests = [], [], []
            for text in batch.column("text").to_pylist():
                places = units(text)
                counts.append(len(places))
                numbers.extend(range(len(places)))
                digests.extend(blake2b(plain(text[a:b]).encode("utf-8", "surrogatepass"), digest_size=16).digest()
                               for a, b in places)
            owner = pa.array([i for i, n in enumerate(counts) for _ in range(n)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owner), batch.column("text_id").take(owner), pa.array(numbers, pa.int32()),
                 pa.array(digests, pa.binary())], ["doc_id", "text_id", "unit", "digest"])
    return docs.mapInArrow(split, "doc_id long, text_id long, unit int, digest binary")


def _later_occurrences(found: DataFrame) -> DataFrame:
    """The rows of ``found`` whose digest has an earlier occurrence."""
    place = F.struct("doc_id", "text_id", "unit")
    # Counted before the shuffle, so a line that a third of all documents share is a few rows here.
    repeated = materialize(found.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where(
        F.col("n") > 1), "repeated")
    # At most COMMON digests can make up a COMMONth of all rows each.  They are sent to the rows, not the rows to them.
    least = found.count() / COMMON
    common, others = repeated.where(F.col("n") > least), repeated.where(F.col("n") <= least)
    common = F.broadcast(common.select("digest", "first"))
    met = found.join(common, "digest").unionByName(
        found.join(common, "digest", "left_anti").join(others.select("digest", "first"), "digest"))
    return met.where(place != F.col("first")).select("doc_id", "text_id", "unit")


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``removed``: their (start, end) in the original text.

    All rows and other columns stay; a column named ``removed`` is replaced.  A
    null text stays null and a text may become empty.  Rows without a doc_id
    stay as they are and don't count as occurrences.  Repeated rows with the same
    doc_id and text are one document.  A stretch of repeated lines and sentences stays
    if it has fewer than ``min_words`` words; in scripts without spaces between words,
    CHARS_PER_WORD characters count as one.
    """
    ship_package(docs.sparkSession)
    keys = [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id")]
    known = docs.select(*keys, "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    found = materialize(_hashed_units(known), "units")
    repeated = materialize(_later_occurrences(found).groupBy("doc_id", "text_id").agg(
        F.collect_set("unit").alias("repeated")), "repeats")
    discard(found)

    def remove(texts: pa.Array, rows: pa.Array) -> pa.Array:
        new, removed = [], []
        for text, own in zip(texts, rows):
            kept, gone = cut(text.as_py(), own.as_py(), min_words) if own.is_valid else (None, [])
            new.append(kept if gone else None)  # null: as it was
            removed.append([{"start": a, "end": b} for a, b in gone])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(removed, kind)], ["text", "removed"])
    # The rows travel as one column, so their names can't clash with those used here.
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *keys).join(
        repeated, ["doc_id", "text_id"], "left")
    # Not to be computed a second time for a filter on the result.
    remover = F.arrow_udf(remove, "text string, removed array<struct<start:int,end:int>>").asNondeterministic()
    cleaned = remover(F.col("row.text"), F.col("repeated"))
    return joined.select("row", cleaned.alias("cleaned")).select(
        *[F.coalesce("cleaned.text", "row.text").alias(c) if c == "text" else F.col(f"row.`{c}`")
          for c in docs.columns if c != "removed"], F.col("cleaned.removed").alias("removed"))
