"""Scores texts for quality with a convolutional network that is trained on labelled documents.

The network reads nothing but a text's bytes, all of them. It is fitted on a
bounded sample: at most about ``SAMPLE_TEXTS`` labelled documents, and of a longer
text a stretch of ``SAMPLE_CHARS`` characters from anywhere in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.llm.convnet import ConvNet, train
from tracewright.llm.frames import documents, map_arrow
from tracewright.llm.words import blocks

#: Labelled documents in the sample that the network is fitted on.
SAMPLE_TEXTS = 6000
#: Characters that one of them adds at most.
SAMPLE_CHARS = 4000
#: Least score of a text that is taken as good.
GOOD_FROM = 0.3


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_TEXTS) -> DataFrame:
    """``text`` and ``quality`` of about ``size`` labelled documents, or of all if there are fewer.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Null ids and labels are left out; of
    several labels or texts of one id the smallest counts. Ids are chosen by their hash, so
    the same tables give the same sample.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("quality"))
    share = min(1.0, size / max(1, known.count()))
    place = lambda salt, n: F.pmod(F.xxhash64("doc_id", F.lit(salt)), n)
    chosen = known.where(place(1, F.lit(1 << 30)) < int(share * (1 << 30))) if share < 1 else known
    stretch = F.substring("text", (place(2, F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min(stretch).alias("text"))
    return found.select("doc_id", "text", "quality")


def fit_classifier(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_TEXTS) -> ConvNet:
    """Train on a sample of the labelled documents; with labels of one kind or none, every text scores one half.

    One task trains on the whole sample, whose size is bounded, and returns the parameters.
    """

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["doc_id"], row["text"].encode(), row["quality"]) for batch in batches for row in batch.to_pylist())
        net = train([text for _, text, _ in rows], [quality for *_, quality in rows])
        yield pa.RecordBatch.from_arrays([pa.array([net.to_bytes()], pa.binary())], names=["net"])

    found = labelled_sample(docs, labels, size).repartition(1).mapInArrow(fitted, "net binary").first()
    return ConvNet.from_bytes(found.net) if found else train([], [])


def score_texts(docs: DataFrame, net: ConvNet) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``, repeated ones included.

    The whole text is read. A null or empty text scores one half; an empty table gives no rows.
    """
    weights = net.weights

    def scored(batch: pa.RecordBatch) -> Iterator[dict]:
        for texts in blocks(batch.column("text")):
            yield {"doc_id": batch.column("doc_id").slice(texts.first, len(texts)), "score": ConvNet(weights).scores(texts)}

    return map_arrow(docs.selectExpr("cast(doc_id as long) doc_id", "text"), scored, "doc_id long, score double")


def quality_score_report(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; the fifth of all documents that ``held_out`` marks takes no part in the training."""
    docs = documents(spark, root)
    held_out = lambda column: F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(~held_out("doc_id"))
    scores = score_texts(docs, fit_classifier(docs, labels))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
