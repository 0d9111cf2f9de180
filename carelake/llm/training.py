"""Fitting a text classifier on a bounded, repeatable sample of the labelled documents."""

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from carelake.llm.columns import ColumnOrName, as_column, sanitize_text
from carelake.sources.scratch import materialize

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """The most that training sees, however many documents are labelled.

    Rows are drawn by a hash of their id. Texts are never cut: one that would exceed `text_bytes`
    is passed over.
    """

    rows_per_class: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Examples in a fixed random order. Their weights average 1 and restore the class shares."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def in_fold(id: ColumnOrName, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves that remainder; false for null."""
    return (crc32(as_column(id).cast("string")) % folds).eqNullSafe(fold)


def fit_on_sample(
    texts: DataFrame,
    labels: DataFrame,
    classes: int,
    bound: SampleLimits,
    fit: Callable[[Sample], Parameters],
) -> Parameters:
    """Draw a sample from (id, text) and (id, label), and run `fit` on it in a task.

    Labels that are null, not from 0 to `classes` - 1, or without a document are ignored. An id
    counts once for each different label it has, with the first of its texts in sort order.
    """
    texts = texts.toDF("id", "text")
    labels = labels.toDF("id", "label")
    usable = materialize(
        labels.withColumn("label", col("label").try_cast("int"))
        .filter(col("label").between(0, classes - 1))
        .distinct()
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    counted = dict(usable.groupBy("label").count().collect())
    population = np.array([counted.get(label, 0) for label in range(classes)])
    if not counted:
        return fit(_collect_sample([], population, bound.text_bytes))

    def fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        saved = io.BytesIO()
        np.savez(saved, **fit(_collect_sample(batches, population, bound.text_bytes)))
        yield pa.record_batch({"parameters": [saved.getvalue()]})

    shuffled = usable.orderBy(xxhash64("id"), "id")
    drawn = (
        shuffled.filter(f"label = {label}").limit(bound.rows_per_class)
        for label in counted
    )
    (fitted,) = (
        texts.join(broadcast(reduce(DataFrame.union, drawn)), "id")
        .groupBy("id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
        .repartition(1)
        .sortWithinPartitions(xxhash64("label", "id"), "id", "label")
        .select("text", "label")
        .mapInArrow(fit_in_task, "parameters binary")
        .collect()
    )
    return dict(np.load(io.BytesIO(fitted.parameters)))


def _collect_sample(
    batches: Iterable[pa.RecordBatch], population: np.ndarray, room: int
) -> Sample:
    texts = [pa.array([], pa.large_string())]
    labels = [np.empty(0, np.int64)]
    for batch in batches:
        fits = np.zeros(len(batch), bool)
        for row, size in enumerate(pc.binary_length(batch["text"]).to_pylist()):
            if size <= room:
                fits[row] = True
                room -= size
        texts.append(batch["text"].filter(fits).cast(pa.large_string()))
        labels.append(batch["label"].to_numpy()[fits])
    labels = np.concatenate(labels)
    weights = population[labels] / np.bincount(labels)[labels]
    return Sample(
        pa.concat_arrays(texts), labels, weights * len(weights) / max(weights.sum(), 1)
    )
