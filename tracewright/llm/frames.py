"""Small DataFrame helpers shared by the text operators.

Operators read the columns ``doc_id`` (bigint) and ``text`` and ignore all
others. A null id is one more id, smaller than all the rest. Rows that repeat
an id are told apart by a hash of their text where a result is joined back, so
repeated rows get equal results and different texts never mix.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewright.sources.tables import reliable_checkpoint, work_dir

_LIBC = ctypes.CDLL(None)

#: Stands for a null id inside the operators.
NO_ID = -(1 << 63)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Id and text of the table ``documents`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")


def id_key(column: str = "doc_id") -> Column:
    """The id with a number in place of null, fit for joins and arrays."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def id_value(column: str = "doc_id") -> Column:
    """Back from :func:`id_key` to the id."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` without nulls, ``version`` (hash of the text) and ``text`` without nulls."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(id_key().alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it yields dictionaries of equally long columns, in the order of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays([_array(values) for values in columns.values()], names=list(columns))
        give_back_memory()

    return df.mapInArrow(run, schema)


def give_back_memory() -> None:
    """Return what a task has freed to the system. Workers outlive their tasks and would keep it beside the next one's."""
    pa.default_memory_pool().release_unused()
    if hasattr(_LIBC, "malloc_trim"):
        _LIBC.malloc_trim(0)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the cluster's shared work folder that nothing uses yet."""
    return f"{work_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"


stored = reliable_checkpoint
