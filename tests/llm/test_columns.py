"""Tests for the size limits on Arrow batches and text chunks passed to Python UDFs."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from carelake.llm.columns import (
    BATCH_BYTES,
    CHUNK_BYTES,
    map_texts,
    limit_arrow_batch_size,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def texts(spark):
    return spark.range(0, 2000, 1, 1).selectExpr(
        "repeat('x', 10000 + int(id % 2)) AS text"
    )


def test_map_texts_processes_all_rows_in_bounded_chunks(texts):
    chunk_sizes = map_texts(
        "text", lambda chunk: pa.array([len(chunk)] * len(chunk)), "long"
    )
    row_count, max_chunk_rows = texts.select(
        count(chunk_sizes), F.max(chunk_sizes)
    ).first()
    assert (row_count, max_chunk_rows) == (2000, CHUNK_BYTES // 10_000)


def test_arrow_batch_size_is_limited_unless_already_configured(spark, texts, configure):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    limit_arrow_batch_size()
    (max_batch_bytes,) = (
        texts.mapInArrow(get_batch_sizes, "size long").select(F.max("size")).first()
    )
    assert max_batch_bytes == pytest.approx(BATCH_BYTES, rel=0.01)

    configure({MAX_BATCH_BYTES_KEY: "123456"})
    limit_arrow_batch_size()
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "123456"
