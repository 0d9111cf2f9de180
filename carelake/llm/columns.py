"""Helpers for wrapping Arrow array functions as Spark column expressions."""

import pickle
import string
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    translate,
    xxhash64,
)

from carelake.llm.arrays import chunk_by_size

ColumnOrName = Column | str

# Intermediate arrays are tens of times larger than the input text, so batches are chunked.
CHUNK_BYTES = 2**20
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def sanitize_text(text: ColumnOrName) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a key that disambiguates null or duplicate ids by text hash. Sorts by id, nulls last."""
    text_hash = xxhash64(text_col).alias("text_hash")
    return F.struct(isnull(id_col).alias("no_id"), col(id_col).alias("id"), text_hash)


def limit_arrow_batch_size() -> None:
    """Cap the session's Arrow batches at `BATCH_BYTES`, unless a limit is already configured.

    Each running task holds one copy of its batch off-heap in the JVM and another in Python.
    Spark's default would let document batches grow to 64 MB.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of whole texts in an Arrow UDF. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
                yield func(texts[chunk])
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size()
    return arrow_udf(process_batches, return_type)(sanitize_text(text))


def struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The fields go through a generator so that a downstream filter does not recompute the struct.
    """
    struct_col = temp_column_name("fields")
    df = df.withColumn(struct_col, struct)
    base_df = df.drop(*df.schema[struct_col].dataType.names)
    return base_df.select("*", inline(array(struct_col))).drop(struct_col)


def share(value: object) -> Broadcast:
    """Broadcast an object from this package. Each Python worker reuses one copy across tasks."""
    return SparkSession.active().sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    """Serialize with cloudpickle, since broadcasts use plain pickle, which omits class code."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
