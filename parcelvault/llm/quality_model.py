"""A quality classifier: naive Bayes features in a linear support vector machine.

Features tell which runs of one to three bytes a text has.  Each is scaled by
the log ratio of its rates in good and bad texts, each text to unit length,
and a linear model with hinge loss is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm.tables import documents, short_batches

BUCKETS = 1 << 18
#: Most labelled rows that a model is fitted on, drawn by a hash of their ids.
SAMPLE = 8192
ROUNDS = 12
PENALTY = 1.0


def features(text: str | None) -> np.ndarray:
    """Buckets of the distinct runs of one, two and three bytes of a text."""
    raw = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    runs = [raw + np.uint32(1 << 24)]
    if len(raw) > 1:
        runs.append((raw[:-1] << 8 | raw[1:]) + np.uint32(2 << 24))
    if len(raw) > 2:
        runs.append((raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) + np.uint32(3 << 24))
    found = np.concatenate([np.unique(x) for x in runs])
    return ((found * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int32)


class Model(NamedTuple):
    ratio: np.ndarray  # log ratio of each bucket
    weight: np.ndarray
    bias: float

    def margin(self, found: np.ndarray) -> float:
        x = self.ratio[found]
        return float(x @ self.weight[found] / max(1e-9, np.sqrt(x @ x)) + self.bias)


def fitted(rows: list[tuple[np.ndarray, int]]) -> Model:
    """The model of (features, label 0 or 1); without rows of both kinds every margin is 0."""
    counts = np.ones((2, BUCKETS))
    for found, label in rows:
        counts[label][found] += 1
    rates = counts / counts.sum(axis=1, keepdims=True)
    ratio = np.log(rates[1] / rates[0])
    weight, bias = np.zeros(BUCKETS), 0.0
    n = np.bincount([label for _, label in rows], minlength=2)
    if not n.all():
        return Model(ratio, weight, bias)
    most = PENALTY * len(rows) / (2 * n)  # both kinds weigh the same
    scaled = [ratio[found] / max(1e-9, np.linalg.norm(ratio[found])) for found, _ in rows]
    dual, rng = np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(ROUNDS):
        for i in rng.permutation(len(rows)):
            found, label = rows[i]
            sign, x = 2 * label - 1, scaled[i]
            slope = sign * (x @ weight[found] + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), most[label])  # the row and its constant have squared length 2
            if new != dual[i]:
                step = (new - dual[i]) * sign
                np.add.at(weight, found, step * x)
                bias += step
                dual[i] = new
    return Model(ratio, weight, bias)


def held_out(doc_id: Column) -> Column:
    """Rows that no model learns from: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def trained(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most `sample` labelled documents that aren't held out; ids with contradicting labels don't count."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("_label"), F.max("quality").alias("_most")).where("_label = _most")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select(F.col("doc_id").alias("_id"), "_label")

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    rows = docs.join(F.broadcast(known), docs["doc_id"] == F.col("_id"))  # at most `sample` rows
    rows = rows.select("_id", "_label", found("text").alias("found")).dropDuplicates(["_id"]).toArrow()
    order = np.argsort(rows["_id"].to_numpy(), kind="stable")
    values = [v.as_py() for v in rows["_label"]]
    arrays = [np.asarray(v.values, np.int32) for v in rows["found"]]
    return fitted([(arrays[i], values[i]) for i in order])


def quality_score(spark: SparkSession, model: Model):
    """A function of a text column: 0 to 1, higher for better texts; null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)  # two numbers for each of BUCKETS buckets

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in columns:
            margins = np.array([own.margin(features(t)) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-2 * np.clip(margins, -50, 50))))

    return score


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs without those that the classifier rejects."""
    return docs.where(quality_score(docs.sparkSession, trained(docs, labels))("text") >= 0.5)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether its id is held out from learning."""
    short_batches(spark)
    docs = documents(spark, sf_dir)
    score = quality_score(spark, trained(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
