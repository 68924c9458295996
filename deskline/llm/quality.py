"""A quality score for documents from a factorisation machine.

Inputs are hashed words, statistics of the text's structure and its length.
The machine weighs each input and, through ``RANK`` factors per input, each
pair of inputs.  All pairs together cost time linear in the inputs: their sum
is half of (sum of factors)^2 minus the sum of squares, factor by factor.

It is trained on at most ``train_rows`` labelled documents of each label; every
document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm.words import hash_words, small_batches

WORD_INPUTS = 1024
STATISTICS = 12
INPUTS = WORD_INPUTS + STATISTICS
RANK = 8
#: Documents of each label that the machine is trained on, at most.
TRAIN_ROWS = 4000
#: Documents scored at or above this are good.
GOOD = 0.7
ROWS_AT_ONCE = 256


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of inputs."""
        sums = x @ self.factors
        pairs = 0.5 * ((sums**2).sum(1) - (x**2) @ (self.factors**2).sum(1))
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def text_inputs(texts: list[str | None]) -> np.ndarray:
    """A row of inputs for each text; a missing text counts as empty."""
    hashes, bounds = hash_words(texts)
    n_words = np.diff(bounds)
    row = np.repeat(np.arange(len(texts)), n_words)
    tally = np.bincount(row * WORD_INPUTS + (hashes % np.uint64(WORD_INPUTS)).astype(np.int64),
                        minlength=len(texts) * WORD_INPUTS).reshape(len(texts), WORD_INPUTS)
    words = tally / np.maximum(np.sqrt((tally**2.0).sum(1, keepdims=True)), 1)
    repeats = np.zeros(len(texts))
    if len(hashes) > 1:
        again = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        repeats = np.bincount(row[1:][again], minlength=len(texts))
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
    counts = np.array([np.bincount(np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
                       for t in texts]).reshape(len(texts), 256)
    size = counts.sum(1)
    upper, lower, digits = counts[:, 65:91].sum(1), counts[:, 97:123].sum(1), counts[:, 48:58].sum(1)
    stops = counts[:, [44, 46]].sum(1)
    marks = counts[:, 33:48].sum(1) + counts[:, 58:65].sum(1) + counts[:, 91:97].sum(1) + counts[:, 123:127].sum(1) - stops
    stats = np.stack([_ratio(upper, upper + lower), _ratio(digits, size), _ratio(stops, n_words), _ratio(marks, size) * 4,
                      np.minimum(_ratio(marks, n_words), 2), _ratio(repeats, n_words), _ratio(distinct, n_words),
                      _ratio(counts[:, 10], n_words) * 4, np.minimum(_ratio(size, n_words) / 10, 2),
                      np.log1p(size) / 12, np.log1p(n_words) / 10, size == 0], 1)
    return np.hstack([words, stats]).astype(np.float32)


def train(x: np.ndarray, y: np.ndarray, epochs: int = 30, rate: float = 0.02, decay: float = 1e-4) -> Machine:
    """A machine fitted by Adam to inputs ``x`` and labels ``y``, both labels weighing the same."""
    rng = np.random.default_rng(7)
    params = [np.zeros(1), np.zeros(x.shape[1]), rng.normal(0, 0.05, (x.shape[1], RANK))]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    share = np.array([max((y == k).mean(), 1e-9) for k in (0, 1)]) if len(y) else np.ones(2)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), 128):
            part = order[at:at + 128]
            b, t = x[part].astype(np.float64), y[part]
            error = (Machine(params[0][0], params[1], params[2]).scores(b) - t) / (2 * share[t]) / len(part)
            sums = b @ params[2]
            grads = [error.sum(keepdims=True), b.T @ error + decay * params[1],
                     b.T @ (error[:, None] * sums) - params[2] * ((b**2).T @ error)[:, None] + decay * params[2]]
            step += 1
            for i, g in enumerate(grads):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g**2
                params[i] = params[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Machine(float(params[0][0]), params[1].astype(np.float32), params[2].astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fit_machine(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> Machine:
    """A machine from labelled documents that are not held out, ``train_rows`` of each label at most."""
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = None
    for label in (0, 1):
        some = (usable.where(F.col("quality") == label).select("doc_id", "quality").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
        chosen = some if chosen is None else chosen.unionByName(some)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            x = text_inputs(batch["text"].to_pylist()).astype(np.float16)
            yield pa.record_batch([batch["quality"], pa.array([r.tobytes() for r in x], pa.binary())], ["quality", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
            .mapInArrow(inputs, "quality int, x binary").toArrow())
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, INPUTS).astype(np.float32)
    order = np.lexsort((*x[:, WORD_INPUTS:].T, x[:, :64].sum(1)))  # the same machine however the rows arrive
    return train(x[order], rows["quality"].to_numpy().astype(np.int64)[order])


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with ``score``, the chance that the text is good; an input column of that name is replaced.

    ``docs`` needs ``text``.  Null and empty texts get a score too.
    """
    docs = docs.drop("score")
    kind = docs.withColumn("score", F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch["text"].to_pylist()
            scores = [machine.scores(text_inputs(texts[at:at + ROWS_AT_ONCE])) for at in range(0, len(texts), ROWS_AT_ONCE)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores).astype(np.float64))],
                                             [*batch.schema.names, "score"])

    return docs.mapInArrow(scored, kind)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    machine = fit_machine(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
