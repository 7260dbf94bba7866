"""SentencePiece encoding by a streaming Viterbi search, and decoding.

The best path is followed with a window of the longest piece: no later piece can
start before it.  Whenever the backpointers of all positions in the window run
through one boundary, the ids up to there are final and leave the window.

A boundary that no piece spans is always such a point.  Pieces hold a space only
at their start, and mostly either letters or other characters.  So a run of one
kind and the spaces before it are a stretch of their own, and the ids of short
stretches are remembered.

Under a unigram model the best path has the highest sum of piece scores.  A BPE
model ranks merges instead.  There, a piece may follow another only if the merges
would turn their joined text into just these two.  Exactly one path keeps that rule
everywhere, and it is what merging the whole text gives, so the search finds it
without holding the text.

Encoding is lossless: characters without a piece become bytes, as does the
character that stands for a space in pieces when a text itself holds it.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.llm.tokens import vocabulary
from logosift.session import ship_package

SPACE = "▁"
_LETTER = r"[^\W\d_²³¹]"
#: A run of letters or of other characters, with the spaces before it; and a whole word, for models whose pieces mix both.
_RUN = re.compile(f"{SPACE}*(?:{_LETTER}+|(?:(?!{_LETTER})[^{SPACE}])+)|{SPACE}+")
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class _Joints(dict):
    """Whether a piece may follow another, by the ids of both: merging their joined text must give just these two.

    The first id is missing at the start and after an unknown character.
    """

    def __init__(self, raw: list[bytes]) -> None:
        super().__init__()
        self.raw = raw
        self.ranks: dict[str, float] = {}

    def __missing__(self, ids: bytes) -> bool:
        parts = [self.raw[i].decode().replace(" ", SPACE) for i in np.frombuffer(ids, np.int32).tolist()]
        joined = "".join(parts)
        # Two pieces that join to a third never stay apart.
        apart = len(parts) == 1 or joined not in self.ranks
        known = self[ids] = apart and self.merge(joined) == parts
        return known

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merges: the best-ranked pair first, the leftmost of equals."""
        parts = list(text)
        ranks = [self.ranks.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > -math.inf:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = self.ranks.get(parts[at - 1] + parts[at], -math.inf)
            if at < len(ranks):
                ranks[at] = self.ranks.get(parts[at] + parts[at + 1], -math.inf)
        return parts


class PieceCodec(dict):
    """Encoder and decoder for one model file; the mapping holds the ids of the stretches met so far."""

    def __init__(self, model: bytes, remember: int = 300_000) -> None:
        super().__init__()
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.remember = remember
        self.matches = ahocorasick.Automaton()
        self.byte_ids = [0] * 256
        self.raw: list[bytes] = []
        self.follows = _Joints(self.raw)
        pieces = []
        scores = [loaded.get_score(i) for i in range(loaded.get_piece_size())]
        self.unknown = min(scores) - 10.0
        # A BPE model holds ranks of merges, which are whole numbers, and not log-probabilities.
        self.by_merges = all(score == int(score) for score in scores)
        for i in range(len(scores)):
            piece = loaded.id_to_piece(i)
            if loaded.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                self.raw.append(bytes([value]))
            elif loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i):
                self.raw.append(b"")
            else:
                self.follows.ranks[piece] = scores[i]
                self.matches.add_word(piece, (len(piece), 0.0 if self.by_merges else scores[i], i.to_bytes(4, "little")))
                self.raw.append(piece.replace(SPACE, " ").encode())
                pieces.append(piece)
        self.matches.make_automaton()
        self.longest = max(map(len, pieces))
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.stretches = (_RUN if all(map(_RUN.fullmatch, pieces)) else _WORD).findall

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of the whole text, which starts with an added space; none for null or empty text."""
        return np.frombuffer(self.encode_bytes(text), dtype=np.int32)

    def encode_bytes(self, text: str | None) -> bytes:
        """The same ids as little-endian 32-bit numbers."""
        if not text:
            return b""
        if len(self) > self.remember:
            self.clear()
        if len(self.follows) > self.remember:
            self.follows.clear()
        marked = []
        for i, part in enumerate((" " + text).split(SPACE)):
            if i:
                marked.append(self._bytes(SPACE))
            marked += map(self.__getitem__, self.stretches(part.replace(" ", SPACE)))
        return b"".join(marked)

    def __missing__(self, stretch: str) -> bytes:
        if len(stretch) > 48:
            return b"".join(self.search(stretch))
        known = self.single.issuperset(stretch)
        ids = self[stretch] = self._search_known(stretch) if known else b"".join(self.search(stretch))
        return ids

    def _search_known(self, text: str) -> bytes:
        """The best path over a short text whose characters are all pieces, so that none is taken as unknown."""
        free, follows = not self.by_merges, self.follows
        score = [-math.inf] * len(text) + [0.0]  # by last character; the start of the text is entry -1
        best = [None] * len(text) + [(0, 0.0, b"")]
        for last, found in self.matches.iter(text):
            value = score[last - found[0]] + found[1]
            if value > score[last] and (free or follows[best[last - found[0]][2] + found[2]]):
                score[last], best[last] = value, found
        ids, last = [], len(text) - 1
        while last >= 0:
            length, _, piece = best[last]
            ids.append(piece)
            last -= length
        ids.reverse()
        return b"".join(ids)

    def _bytes(self, char: str) -> bytes:
        return np.array([self.byte_ids[b] for b in char.encode()], dtype=np.int32).tobytes()

    def search(self, text: str, window: int | None = None):
        """Ids of the best path over ``text``, yielded as soon as they are final."""
        window = max(window or 0, self.longest)
        first, limit = 0, 4 * window  # position of the first entry below, and entries to hold before looking
        score, back, piece = [0.0], [0], [b""]
        for last, (length, value, i) in self.matches.iter(text):
            while first + len(score) <= last + 1:
                first, limit = self._grow(text, first, limit, window, score, back, piece, out := [])
                yield from out
            start, end = last + 1 - length - first, last + 1 - first
            if score[start] + value > score[end] and (not self.by_merges or self.follows[piece[start] + i]):
                score[end], back[end], piece[end] = score[start] + value, start + first, i
        while first + len(score) <= len(text):
            first, limit = self._grow(text, first, limit, window, score, back, piece, out := [])
            yield from out
        yield self._path(text, first, first + len(score) - 1, back, piece)

    def _grow(self, text, first, limit, window, score, back, piece, out) -> tuple[int, int]:
        """Add the next position, reached as an unknown character; give up the settled part of a full window."""
        if len(score) >= limit:
            end = first + len(score) - 1
            paths = set(range(max(first, end - window), end + 1))
            while len(paths) > 1:
                latest = max(paths)
                paths.remove(latest)
                paths.add(back[latest - first])
            meet = paths.pop()
            if meet > first:
                out.append(self._path(text, first, meet, back, piece))
                for column in (score, back, piece):
                    del column[:meet - first]
                first, limit = meet, 4 * window
                back[0] = meet
            else:
                limit *= 2
        score.append(score[-1] + self.unknown)
        back.append(first + len(back) - 1)
        piece.append(b"")
        return first, limit

    def _path(self, text, first, end, back, piece) -> bytes:
        ids = []
        while end > first:
            start, i = back[end - first], piece[end - first]
            ids.append(i or self._bytes(text[start:end]))
            end = start
        return b"".join(reversed(ids))

    def decode(self, ids) -> str:
        """The text of ``ids``, without the added space."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def _codecs(df: DataFrame, path: str | None):
    ship_package(df.sparkSession)
    with open(path or vocabulary(None, "piece_bpe_32k.model"), "rb") as file:
        shared = df.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file: fixed size
    held: list[PieceCodec] = []

    def codec() -> PieceCodec:
        if not held:
            held.append(PieceCodec(shared.value))
        return held[0]
    return codec


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, text, ids, restored) for each document.  Other columns are left out.

    Null and empty texts have no ids.  ``restored`` tells whether decoding the
    ids gave the text back (empty for null).
    """
    codec = _codecs(docs, model_path)

    def convert(texts: pa.Array) -> pa.Array:
        ids, ends, restored = bytearray(), [0], []
        for text in texts:  # one by one: a batch may hold many long texts
            text = text.as_py() or ""
            found = codec().encode_bytes(text)
            restored.append(codec().decode(np.frombuffer(found, dtype=np.int32).tolist()) == text)
            ids += found
            ends.append(len(ids) // 4)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(ids)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
        return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["ids", "restored"])
    found = F.arrow_udf(convert, "ids array<int>, restored boolean")(F.col("text"))
    return docs.select("doc_id", "text", found.alias("found")).select("doc_id", "text", "found.ids", "found.restored")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text of ``ids``; null ids give null."""
    codec = _codecs(encoded, model_path)

    def convert(rows: pa.Array) -> pa.Array:
        return pa.array((None if ids is None else codec().decode(ids) for ids in (row.as_py() for row in rows)), pa.string())
    return encoded.withColumn("decoded", F.arrow_udf(convert, "string")(F.col("ids")))
