"""Run Python functions on executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import tierhouse
from tierhouse.sources import files
from tierhouse.sources.scratch import new_scratch_folder

# Python objects use far more memory than Arrow data, so limit how much is converted at once.
SLICE_BYTES = 512 * 1024

# With Spark's default, each task's JVM and Python sides can both buffer several ~64 MB batches.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024

_initialised_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and lower the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if spark.sparkContext.applicationId not in _initialised_app_ids:
        _ship_code(spark)
        _initialised_app_ids.add(spark.sparkContext.applicationId)


def _ship_code(spark: SparkSession) -> None:
    package_dir = Path(tierhouse.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = files.qualify_path(spark, f"{new_scratch_folder(spark, 'code')}.zip")
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(path)


def iter_slices[Rows: (pa.Array, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    """Split an array or batch until each slice fits in ``SLICE_BYTES`` or holds a single row."""
    if len(rows) <= 1 or rows.nbytes <= SLICE_BYTES:
        yield rows
    else:
        yield from iter_slices(rows[: len(rows) // 2])
        yield from iter_slices(rows[len(rows) // 2 :])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to Python strings. Nulls become empty; invalid UTF-8 becomes U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema to an Arrow schema. Driver only, as it needs the session."""
    return to_arrow_schema(DataType.fromDDL(schema))


def apply_text_udf(
    func: Callable[[str], object], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to each full text as an Arrow UDF, treating null as an empty string."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = (list(map(func, decode_texts(chunk))) for chunk in iter_slices(texts))
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(apply, spark_type)(text)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of small, non-empty batches."""
    prepare_workers(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            chunk for batch in batches for chunk in iter_slices(batch) if len(chunk)
        )

    return df.mapInArrow(apply, schema)
