"""Quality scores from random-indexing word vectors and a small neural network.

Every word starts as a fixed random vector; its learned vector adds the random vectors of the words around it in sample
text. Words are known by a hash of their letters and, apart, by their shape (capitals, digits, signs), so unseen words
still count. A document is the mean of its words' vectors and of the products of neighbouring ones, which grow where
words repeat. Two dense layers turn that into a logit; a temperature fitted on rows kept back makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.storage import in_fold, limit_batches
from gustline.llm.words import WordHasher, find_words, row_groups, text_bytes

VOCABULARY = 1 << 15
DIMENSIONS = 32
STEP = 1 << 16


def kinds_of_bytes() -> np.ndarray:
    """0 lower-case letters and bytes beyond ASCII, 1 capitals, 2 digits, 3 other signs."""
    kinds = np.full(256, 3)
    kinds[97:123] = kinds[128:] = 0
    kinds[65:91], kinds[48:58] = 1, 2
    return kinds


class WordVectors:
    """Rows of `vectors` by word hash, then 4096 more by shape."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.hasher = WordHasher(seed)
        self.kinds = np.eye(4, dtype=np.int32)[kinds_of_bytes()]
        size = VOCABULARY + 4096
        self.random = (rng.integers(0, 2, (size, DIMENSIONS)) * 2 - 1).astype(np.float32) * (rng.random((size, DIMENSIONS)) < 0.25) / np.sqrt(DIMENSIONS / 4, dtype=np.float32)
        self.vectors = self.random.astype(np.float32)

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the row of its letters and that of its shape: how many bytes of each kind, up to seven."""
        word = (self.hasher(data, starts, ends) % np.uint64(VOCABULARY)).astype(np.int64)
        shape = np.zeros(len(starts), np.int64)
        for k in range(4):
            sums = np.concatenate([[0], np.cumsum(self.kinds[:, k][data])])
            shape = shape * 8 + np.minimum(sums[ends] - sums[starts], 7)
        return word, VOCABULARY + shape

    def learn(self, texts: pa.Array) -> None:
        """Add to each word the random vectors of its neighbours, scaled to length one."""
        data, offsets = text_bytes(texts)
        starts, ends, _ = find_words(data, offsets)
        word, shape = self.rows(data, starts, ends)
        context = np.zeros_like(self.random)
        for a, b in ((word[1:], word[:-1]), (word[:-1], word[1:]), (shape[1:], shape[:-1]), (shape[:-1], shape[1:])):
            np.add.at(context, a, self.random[b])
        self.vectors = self.random + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """One row of features per text; zeros for a text without words."""
        data, offsets = text_bytes(texts)
        out = np.zeros((len(texts), 3 * DIMENSIONS + 1), np.float32)
        for low, high in row_groups(offsets, 1 << 21):
            part = data[offsets[low] : offsets[high]]
            starts, ends, first = find_words(part, offsets[low : high + 1] - offsets[low])
            word, shape = self.rows(part, starts, ends)
            text = np.repeat(np.arange(low, high), np.diff(first))
            for a in range(0, len(word), STEP):
                b = min(len(word), a + STEP)
                own, form = self.vectors[word[a:b]], self.vectors[shape[a:b]]
                after = self.vectors[word[a + 1 : b + 1]]
                pairs = np.zeros_like(own)
                pairs[: len(after)] = own[: len(after)] * after * (text[a : a + len(after)] == text[a + 1 : b + 1])[:, None]
                heads = np.flatnonzero(np.diff(text[a:b], prepend=-1))
                out[text[a:b][heads], :-1] += np.add.reduceat(np.hstack([own, form, pairs]), heads)
            n = np.diff(first)[:, None]
            out[low:high, :-1] /= np.maximum(n, 1)
            out[low:high, -1:] = np.log1p(n) / 8
        return out


@dataclass
class QualityModel:
    words: WordVectors
    layers: list[np.ndarray]
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        shift, scale, w1, b1, w2, b2 = self.layers
        return np.maximum((x - shift) / scale @ w1 + b1, 0) @ w2 + b2

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.words.pool(texts)) / self.temperature, -50, 50).astype(float)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 40, seed: int = 5) -> tuple[list[np.ndarray], float]:
    """Weights of two layers by Adam on the logistic loss, and the temperature that suits a tenth of the rows, kept back."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    x, y = x[order].astype(float), y[order].astype(float)
    kept = max(1, len(x) // 10)
    shift, scale = x.mean(0), x.std(0) + 1e-3
    weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(())]
    net = QualityModel(None, [shift, scale, *weights], 1.0)
    mean, square, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    z, target = (x[kept:] - shift) / scale, y[kept:]
    for _ in range(epochs):
        for at in np.array_split(rng.permutation(len(z)), max(1, len(z) // 128)):
            if not len(at):
                continue
            w1, b1, w2, b2 = weights
            inner = np.maximum(z[at] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -50, 50))) - target[at]) / len(at)
            back = np.outer(error, w2) * (inner > 0)
            slopes = [z[at].T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, error.sum()]
            t += 1
            for k, slope in enumerate(slopes):
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                weights[k] = weights[k] - 0.005 * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.999**t)) + 1e-8)
            net.layers[2:] = weights
    held = net.logits(x[:kept])
    choices = np.geomspace(0.25, 16, 49)
    loss = [np.logaddexp(0, np.where(y[:kept] > 0, -held, held) / c).mean() for c in choices]
    return [np.asarray(w, np.float32) for w in net.layers], float(choices[int(np.argmin(loss))])


def train(docs: DataFrame, labels: DataFrame, vector_texts: int = 1500, window_chars: int = 2000, labelled_rows: int = 12000) -> QualityModel | None:
    """Learn `labels.quality` from documents outside the held-out fold; None if no such document is labelled.

    Bounds of the sample: word vectors come from one window of `window_chars` characters in about `vector_texts`
    documents, the network from the whole texts of about `labelled_rows`, both drawn by a hash of the id.
    """
    limit_batches(docs.sparkSession)
    marked = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    marked = marked.where(~in_fold(F.col("doc_id")))
    total = marked.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20))

    def drawn(n: int) -> DataFrame:
        return docs.select("doc_id", "text").join(F.broadcast(marked.where(draw < (1 << 20) * min(1.0, n / max(total, 1)))), "doc_id")

    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - window_chars, F.lit(0)) + 1)
    parts = drawn(vector_texts).where("text is not null").select("doc_id", F.substring("text", start.cast("int"), F.lit(window_chars)).alias("part")).collect()
    words = WordVectors()
    words.learn(pa.array([r.part for r in sorted(parts)], pa.string()))
    shared = docs.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pooled = shared.value.pool(texts)
            yield pa.FixedSizeListArray.from_arrays(pa.array(pooled.ravel()), pooled.shape[1]).cast(pa.list_(pa.float32()))

    rows = sorted(drawn(labelled_rows).select("doc_id", "quality", features("text").alias("x")).collect())
    if not rows:
        return None
    return QualityModel(words, *fit_network(np.array([r.x for r in rows], np.float32), np.array([r.quality for r in rows]) > 0))


def scorer(spark: SparkSession, model: QualityModel | None):
    """A column function: text to the probability of label 1. Null reads as empty; without any label all score 0.5."""
    if model is None:
        return lambda text: F.lit(0.5)
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.score(texts), pa.float64())

    return score


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document from its whole text, and 1 where it reaches `threshold`."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), scorer(spark, model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Drop documents that score below `threshold`; the others pass unchanged."""
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.withColumn("__score", scorer(spark, model)(F.col("text"))).where(F.col("__score") >= threshold).drop("__score")
