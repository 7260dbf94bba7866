"""Text quality by ordinal regression on graded ratings.

One weight vector on hashed text features gives a document's place on a line,
and ordered thresholds cut that line into grades: the log-odds of a grade above
k are the place minus threshold k.  That gives the probability of every tail,
from which documents are selected, and the expected grade.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logosift.llm.words import word_hashes
from logosift.session import ship_package

WORD_DIMS, SHAPE_DIMS = 1 << 18, 1 << 10
DIMS = WORD_DIMS + SHAPE_DIMS + 1
SAMPLE = 12_000  # rated documents to learn from: a fixed sample however many ratings there are

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_NO_PUNCTUATION = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_CLASS = np.full(256, 3, dtype=np.int64)  # lower-case and bytes of other scripts
_CLASS[65:91], _CLASS[48:58], _CLASS[[32, 9, 10, 13]] = 1, 2, 0
for _i, _c in enumerate(_PUNCTUATION):
    _CLASS[_c] = 4 + _i % 28


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sparse (indices, values): which words occur, the mix of character kinds, and how far words repeat."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(raw.translate(_NO_PUNCTUATION))
    if not len(words):
        return np.array([DIMS - 1], dtype=np.int32), np.ones(1, dtype=np.float32)
    distinct = np.unique(words >> np.uint64(64 - WORD_DIMS.bit_length() + 1)).astype(np.int32)
    kinds = _CLASS[np.frombuffer(raw, dtype=np.uint8)]
    pairs = np.bincount(kinds[:-1] * 32 + kinds[1:], minlength=SHAPE_DIMS) / len(kinds)
    shape = np.flatnonzero(pairs)
    repeats = float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0
    at = np.concatenate([distinct, (WORD_DIMS + shape).astype(np.int32), [DIMS - 1]])
    x = np.concatenate([np.ones(len(distinct)), 16 * np.sqrt(pairs[shape]), [16 * repeats]])
    return at.astype(np.int32), x.astype(np.float32)


class OrdinalModel:
    """Cumulative-link regression: P(grade > k) = 1 / (1 + exp(threshold_k - place))."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, n_grades: int,
                 steps: int = 150, rate: float = 0.1, penalty: float = 3e-4,
                 least_rows: int = 30) -> None:
        self.weights = np.zeros(DIMS, dtype=np.float32)
        self.thresholds = np.zeros(n_grades - 1)
        if not rows:
            return
        above = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
        self.thresholds = np.log(1 - above) - np.log(above)
        row = np.repeat(np.arange(len(rows)), [len(at) for at, _ in rows])
        at, x = (np.concatenate(part) for part in zip(*rows))
        common = np.bincount(at, minlength=DIMS)[at] >= least_rows  # features of a few rows would only be memorised
        row, x = row[common], x[common]
        used, at = np.unique(at[common], return_inverse=True)
        truth = grades[:, None] > np.arange(n_grades - 1)
        values = np.concatenate([np.zeros(len(used)), self.thresholds])
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):  # gradient descent with adaptive steps over the whole sample
            place = np.bincount(row, weights=values[at] * x, minlength=len(rows))
            error = 1 / (1 + np.exp((values[len(used):] - place[:, None]).clip(-30, 30))) - truth
            slope = np.concatenate([np.bincount(at, weights=error.sum(axis=1)[row] * x, minlength=len(used)) / len(rows)
                                    + penalty * np.tanh(100 * values[:len(used)]), -error.mean(axis=0)])
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope * slope
            values -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
            values[len(used):].sort()
        self.weights[used] = values[:len(used)]
        self.thresholds = values[len(used):]

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each k below the highest grade."""
        at, x = features(text)
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.weights[at] @ x, -30, 30)))


def fit_quality_model(rated: DataFrame, n_grades: int, sample: int = SAMPLE) -> OrdinalModel:
    """Learn from ``rated`` (doc_id, text, grade from 0); rows without a grade are skipped, at most ``sample`` are used."""
    ship_package(rated.sparkSession)

    def convert(batches):
        for batch in batches:
            rows = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.array([a.tobytes() for a, _ in rows], pa.binary()),
                 pa.array([x.tobytes() for _, x in rows], pa.binary())], ["grade", "at", "x"])
    ids = rated.where(F.col("grade").isNotNull()).select("doc_id").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = rated.where(F.col("grade").isNotNull()).join(F.broadcast(ids), "doc_id", "left_semi")
    rows = chosen.select(F.col("grade").cast("int"), "text").mapInArrow(
        convert, "grade int, at binary, x binary").collect()
    vectors = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32)) for r in rows]
    return OrdinalModel(vectors, np.array([r["grade"] for r in rows]), n_grades)


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, expected_grade, tails) for each document; ``tails[k]`` is the probability of a grade above k.

    A null or empty text is graded by what was learned of texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # fixed size

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.tails(t).tolist() for t in texts.to_pylist()], pa.list_(pa.float64()))
    tails = F.arrow_udf(score, "array<double>")(F.col("text"))
    return docs.select("doc_id", tails.alias("tails")).select(
        "doc_id", F.aggregate("tails", F.lit(0.0), lambda a, b: a + b).alias("expected_grade"), "tails")
