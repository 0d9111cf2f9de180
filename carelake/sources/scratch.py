"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

What is kept there outlives any executor. A lazy result may go on reading from it after the function
that made it has returned, so the folder needs an expiry rule.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from carelake.sources.filesystem import HadoopFiles

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_staging_folder: ContextVar[str | None] = ContextVar("staging_folder", default=None)


class MaterializedRows(NamedTuple):
    rows: DataFrame
    count: int
    # Estimated uncompressed in-memory size, in bytes.
    size: int


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="carelake-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Like `new_scratch_path`, but inside a `staging` block the path is deleted when the block exits."""
    return f"{_staging_folder.get() or get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    Unlike a checkpoint, the result has accurate size statistics in the query plan. Spark broadcasts
    it in a join only if it is under the broadcast threshold, and otherwise shuffles it and splits
    skewed partitions.
    """
    path = new_staging_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_stats(df: DataFrame) -> MaterializedRows:
    """Like `materialize`, but also collect the row count and estimated size during the write."""
    row_size_sql = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    observation = Observation()
    metrics = F.expr("count(*) AS count"), F.expr(
        f"zeroifnull(sum({row_size_sql})) AS size"
    )
    return MaterializedRows(
        materialize(df.observe(observation, *metrics)), **observation.get
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete any data materialized inside the block on exit. It must not be used afterwards."""
    with HadoopFiles(spark).temporary_folder(get_scratch_root(spark)) as staging_dir:
        token = _staging_folder.set(staging_dir)
        try:
            yield
        finally:
            _staging_folder.reset(token)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size: 8 bytes plus any string, binary or nested content."""
    match data_type:
        case StringType() | BinaryType():
            terms = [f"octet_length({expr})"]
        case StructType():
            terms = [
                _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in data_type
            ]
        case ArrayType(elementType=element_type):
            terms = [
                f"aggregate({expr}, 0L, (n, item) -> n + {_byte_size_sql('item', element_type)})"
            ]
        case MapType():
            accessors = {
                "map_keys": data_type.keyType,
                "map_values": data_type.valueType,
            }
            terms = [
                _byte_size_sql(f"{func}({expr})", ArrayType(dtype))
                for func, dtype in accessors.items()
            ]
        case _:
            terms = []
    return " + ".join(["8L", *(f"zeroifnull({term})" for term in terms)])
