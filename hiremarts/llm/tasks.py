"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiremarts.llm.arrays import chunk_by_size
from hiremarts.storage import get_checkpoint_folder

BATCH_BYTES = 1 << 20

Columns = Sequence
Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield columns, as arrays or lists, in ``schema`` order."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches with about 1 MiB in the ``sized_by`` column, to bound its memory usage."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, sized_by)), schema
    )


def filter_by_text(
    df: DataFrame, text: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by applying ``predicate`` to ``text`` in batches of about 1 MiB. Only ``text`` is sent to Python."""
    _ship_package(df.sparkSession)

    @F.arrow_udf("boolean")
    def evaluate_predicate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_batches([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate(
                    [np.empty(0, bool), *(predicate(batch["text"]) for batch in slices)]
                )
            )
        pa.default_memory_pool().release_unused()

    return df.where(evaluate_predicate(text))


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text", size: int = BATCH_BYTES
) -> Batches:
    """Split batches on row boundaries so that each slice has about ``size`` bytes in the ``sized_by`` column."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch[sized_by]).fill_null(0).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they do not need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            staging_dir = get_checkpoint_folder(spark).new_child("hiremarts-code")
            staging_dir.remove_at_exit()
            zip_path = staging_dir / f"{staging_dir.name}.zip"
            zip_path.create(buffer.getvalue())
            spark.sparkContext.addPyFile(str(zip_path))
        _shipped_contexts.add(spark.sparkContext)
