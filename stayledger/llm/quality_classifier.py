"""Document quality by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.text_arrays import slices, utf8_bytes, word_codes

ACCEPT = 0.7
#: Each statistic with its usual value in prose. A short text says little, so its statistics start from these.
STATISTICS = {
    "word_length": 5.5, "capitals": 0.02, "marks": 0.001, "stops": 0.03, "digits": 0.002,
    "line_ends": 0.03, "short_words": 0.4, "repeated_next": 0.003, "variety": 1.0,
}
PRIOR_WORDS = 15

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_STOP = np.isin(np.arange(256), list(b".,;:?"))
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)]) & ~_STOP


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text: logarithms of smoothed shares and of mean word length.

    Every share is taken as if ``PRIOR_WORDS`` words of usual prose were added to the text. All of
    a text's bytes count. A null or empty text gets the row that zero counts give.
    """
    data, starts = utf8_bytes(texts)
    codes, bounds = word_codes(texts)

    def per_text(flags: np.ndarray, edges: np.ndarray = starts) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags))
        return (sums[edges[1:]] - sums[edges[:-1]]).astype(float)

    words = np.diff(bounds).astype(float)
    inner = per_text(~_SPACE[data])
    token_start = ~_SPACE[data]
    token_start[1:] &= _SPACE[data[:-1]]
    at = np.flatnonzero(token_start)
    length = np.diff(np.append(at, len(data)))
    tokens = per_text(token_start)
    short = np.zeros(len(data), bool)
    short[at[length <= 4]] = True
    text = np.repeat(np.arange(len(words)), np.diff(bounds))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    pairs = np.unique((text.astype(np.uint64) << np.uint64(44)) | (codes >> np.uint64(20)))
    distinct = np.bincount((pairs >> np.uint64(44)).astype(np.int64), minlength=len(words))

    def share(name: str, part: np.ndarray, whole: np.ndarray, weight: float = PRIOR_WORDS) -> np.ndarray:
        return np.log((part + weight * STATISTICS[name]) / (whole + weight))

    letters = PRIOR_WORDS * STATISTICS["word_length"]
    return np.column_stack([
        share("word_length", inner, tokens),
        share("capitals", per_text(_CAPITAL[data]), inner, letters),
        share("marks", per_text(_MARK[data]), inner, letters),
        share("stops", per_text(_STOP[data]), inner, letters),
        share("digits", per_text(_DIGIT[data]), inner, letters),
        share("line_ends", per_text(data == 10), tokens),
        share("short_words", per_text(short), tokens),
        share("repeated_next", per_text(again, bounds), words),
        np.log((distinct + PRIOR_WORDS) / (words + PRIOR_WORDS) ** 0.85),
    ])


@dataclass(frozen=True)
class ClassDensity:
    """A class as a normal distribution, with what scoring needs precomputed."""

    mean: np.ndarray
    whitener: np.ndarray
    log_norm: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        distance = (((rows - self.mean) @ self.whitener.T) ** 2).sum(axis=1)
        return self.log_norm - 0.5 * distance


@dataclass(frozen=True)
class QualityModel:
    """Both class densities; ``scale`` tempers the log-density difference before the logistic."""

    good: ClassDensity
    poor: ClassDensity
    log_odds: float
    scale: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        margin = self.good.log_density(rows) - self.poor.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(self.scale * margin + self.log_odds, -500, 500)))


def fitted_density(count: float, total: np.ndarray, squares: np.ndarray, ridge: float) -> ClassDensity:
    """The density from a class's count, sum and sum of outer products.

    The covariance is shrunk towards a multiple of the unit matrix by the oracle-approximating
    amount, which needs only these sums, and factored once.
    """
    size = len(total)
    mean = total / count
    cov = squares / count - np.outer(mean, mean)
    trace, trace2 = np.trace(cov), (cov**2).sum()
    spread = (count + 1 - 2 / size) * (trace2 - trace**2 / size)
    weight = min(1.0, ((1 - 2 / size) * trace2 + trace**2) / spread) if spread > 0 else 1.0
    cov = (1 - weight) * cov + (weight * trace / size + ridge) * np.eye(size)
    factor = np.linalg.cholesky(cov)
    return ClassDensity(mean, np.linalg.inv(factor), -np.log(np.diag(factor)).sum())


def _statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text as a list column, so that joins carry these few numbers instead of texts."""
    parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]), ["text"])
    rows = np.concatenate([np.zeros((0, len(STATISTICS))), *(text_statistics(p.column("text")) for p in parts)])
    ends = np.arange(len(rows) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def fit_quality(docs: DataFrame, labels: DataFrame, temper: float = 0.5, ridge: float = 1e-3) -> QualityModel | None:
    """Learn from every labelled text of ``docs`` (doc_id, text) joined to ``labels`` (doc_id, quality).

    Tasks reduce their texts to one row of sums per class, so the driver receives a few hundred
    numbers per partition whatever the corpus. Labels other than 0 and 1, and other columns, are
    ignored. Returns None unless both classes have a text.
    """
    width = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 + width + width * width))
        for batch in batches:
            rows = np.asarray(batch.column("statistics").flatten()).reshape(-1, width)
            marks = np.asarray(batch.column("quality"))
            for mark in (0, 1):
                own = rows[marks == mark]
                totals[mark] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        for mark in (0, 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(totals.shape[1], mark)), pa.array(np.arange(totals.shape[1])), pa.array(totals[mark])],
                names=["mark", "slot", "value"],
            )

    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    measured = docs.select("doc_id", F.arrow_udf(_statistics, "array<double>")("text").alias("statistics"))
    joined = measured.join(marked, "doc_id").select("statistics", "quality")
    table = joined.mapInArrow(sums, "mark bigint, slot bigint, value double").groupBy("mark", "slot").agg(F.sum("value").alias("value")).toPandas()
    totals = np.zeros((2, 1 + width + width * width))
    totals[table["mark"], table["slot"]] = table["value"]
    if totals[:, 0].min() < 1:
        return None
    poor, good = (fitted_density(t[0], t[1 : 1 + width], t[1 + width :].reshape(width, width), ridge) for t in totals)
    return QualityModel(good, poor, float(np.log(totals[1, 0] / totals[0, 0])), temper)


def quality_score(model: QualityModel | None) -> Callable[[str], Column]:
    """A column function of a text column: the chance that the text is of good quality.

    Null and empty texts are scored by their zero counts. Without a model every score is 0.5.
    """

    def score(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]), ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(model.score(text_statistics(p.column("text"))) for p in parts)]))

    return F.arrow_udf(score, "double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a quarter of all ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document in ``folder``, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", quality_score(model)("text").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
