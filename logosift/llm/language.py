"""Language identification in two steps: the language family, then the language within it.

Both steps are duels of linear SVMs on hashed letter n-grams, so the machines
that separate close relatives learn only from those languages.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logosift.llm import svm
from logosift.session import ship_package

#: Language codes by family; a code that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv", "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk", "uralic": "et fi hu", "turkic": "az kk ky tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur", "semitic": "am ar he mt", "dravidian": "kn ml ta te",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNDETERMINED = "und"
DIMS = 1 << 14
PER_LANGUAGE = 600  # training documents of each language: a fixed sample however large the corpus is

_LETTERLIKE = re.compile(r"[^\W\d_]")  # letters, and number signs such as one half
_PIECE = 1 << 20
_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32


def has_letters(text: str) -> bool:
    """Whether any character is a letter in Unicode."""
    return any(m.group().isalpha() for m in _LETTERLIKE.finditer(text))


def letter_ngrams(text: str) -> np.ndarray:
    """Counts of hashed sequences of two and three letters over the whole text; other ASCII characters act as spaces."""
    counts = np.zeros(DIMS, dtype=np.int64)
    shift = np.uint32(32 - DIMS.bit_length() + 1)
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at:at + _PIECE + 2].lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(codes < 128, _FOLD[np.minimum(codes, 127)], codes)
        if len(codes) > 2:
            two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
            three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x165667B1)
            counts += np.bincount(two * np.uint32(0x9E3779B1) >> shift, minlength=DIMS)
            counts += np.bincount(three * np.uint32(0x9E3779B1) >> shift, minlength=DIMS)
    return counts


def _unit(text: str) -> np.ndarray:
    x = np.sqrt(letter_ngrams(text).astype(np.float32))
    return x / max(float(np.sqrt(x @ x)), 1e-9)


def training_rows(labelled: DataFrame, per_language: int) -> list:
    """At most ``per_language`` (lang, indices, values) rows of each language, chosen by a hash of doc_id."""
    chosen = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang", F.row_number().over(
                  Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")).alias("_n"))
              .where(F.col("_n") <= per_language).select("doc_id", "lang"))

    def features(batches):
        for batch in batches:
            rows = [_unit(t) for t in batch.column("text").to_pylist()]
            at = [np.flatnonzero(x).astype(np.int32) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([a.tobytes() for a in at], pa.binary()),
                 pa.array([x[a].tobytes() for x, a in zip(rows, at)], pa.binary())], ["lang", "at", "x"])
    # The sample's size is fixed by per_language and the number of languages, so it may be broadcast and collected.
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
    return sample.select("lang", "text").mapInArrow(features, "lang string, at binary, x binary").collect()


class LanguageModel:
    """The fitted machines: one set between families and one within each family of several languages."""

    def __init__(self, rows: list) -> None:
        vectors = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32)) for r in rows]
        by_family = defaultdict(list)
        for vector, row in zip(vectors, rows):
            by_family[_FAMILY_OF.get(row["lang"], row["lang"])].append((vector, row["lang"]))
        names = [f for f, own in by_family.items() for _ in own]
        self.families, columns = svm.fit_pairs([v for own in by_family.values() for v, _ in own], names, DIMS)
        self.weights, self.within = [columns], {}
        at = columns.shape[1]
        for family, own in by_family.items():
            languages, columns = svm.fit_pairs([v for v, _ in own], [label for _, label in own], DIMS)
            self.within[family] = (languages, at, at + columns.shape[1])
            self.weights.append(columns)
            at += columns.shape[1]
        self.weights = np.concatenate(self.weights, axis=1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 if there are no letters or no languages were learned."""
        if not text or not self.families or not has_letters(text):
            return UNDETERMINED, 0.0
        margins = _unit(text) @ self.weights
        family, sure = svm.vote(margins[:len(self.families) * (len(self.families) - 1) // 2], len(self.families))
        languages, first, last = self.within[self.families[family]]
        language, surer = svm.vote(margins[first:last], len(languages))
        return languages[language], sure * surer


def fit_language_model(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled`` (doc_id, text, lang); rows without either are skipped."""
    ship_package(labelled.sparkSession)
    return LanguageModel(training_rows(labelled, per_language))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for the whole ``text``; columns of those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the languages alone

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([a for a, _ in found], pa.string()),
                                           pa.array([b for _, b in found], pa.float64())], ["lang", "score"])
    # Not to be computed a second time for a filter on the result.
    guess = F.arrow_udf(predict, "lang string, score double").asNondeterministic()(F.col("text"))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, guess.alias("_guess")).select(
        *kept, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
