"""The split of labelled documents, and the bounded samples that classifiers are fitted on."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardbook.llm.documents import text_or_empty

FOLDS = 5


def held_out() -> Column:
    """True for the fifth of the ids whose labels are never learned. False for a null id."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % FOLDS)
        .eqNullSafe(0)
        .alias("held_out")
    )


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """One ``label`` of 0 or 1 per ``doc_id`` that is not held out.

    Rows with a null id or any other label are left out, and 1 wins where an id has both.
    """
    usable = labels.filter(
        F.isnotnull("doc_id") & ~held_out() & F.col(column).isin(0, 1)
    )
    return usable.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))


@dataclass(frozen=True)
class SampleLimits:
    """The most documents, and the most bytes of text, that a classifier is fitted on."""

    rows: int
    text_bytes: int

    def draw(
        self, docs: DataFrame, eligible: DataFrame, *preference: Column
    ) -> DataFrame:
        """Rows of ``eligible``, which has one per ``doc_id``, each with its whole ``text``.

        They are taken by ``preference`` and then by a hash of the id, until a bound is reached. A
        text that alone exceeds the bytes is passed over, since no text is ever cut.
        """
        order = [*preference, F.xxhash64("doc_id"), "doc_id"]
        chosen = eligible.join(docs.select("doc_id"), "doc_id", "left_semi")
        chosen = chosen.orderBy(*order).limit(self.rows)
        texts = docs.select("doc_id", text_or_empty()).join(
            F.broadcast(chosen), "doc_id"
        )
        texts = texts.groupBy(*eligible.columns).agg(F.max("text").alias("text"))
        size = F.octet_length("text")
        so_far = F.sum(size).over(Window.partitionBy(F.lit(0)).orderBy(*order))
        fitting = texts.filter(size <= self.text_bytes).withColumn("so_far", so_far)
        return fitting.filter(F.col("so_far") <= self.text_bytes).drop("so_far")


def fit_on_sample[Model](
    sample: DataFrame, learn: Callable[[pa.Array, np.ndarray], Model]
) -> Model:
    """Give a bounded sample's texts and labels to ``learn``, which must return plain data.

    It runs in a task, so that only the model comes back and not the texts.
    """

    def learn_in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.Table.from_batches(batches).sort_by("doc_id")
            model = learn(rows["text"].combine_chunks(), rows["label"].to_numpy())
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    fitted = sample.coalesce(1).mapInArrow(learn_in_task, "model binary").collect()
    return (
        pickle.loads(fitted[0].model)
        if fitted
        else learn(pa.array([], "string"), np.empty(0))
    )
