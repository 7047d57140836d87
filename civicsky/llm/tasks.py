"""Helpers for running vectorized code in Spark tasks, slicing the input to bound worker memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import civicsky
from civicsky.scratch import get_application_folder
from civicsky.sources.folders import Folder

# Target bytes of text per slice. Texts are never split, so a long text can exceed this size.
SLICE_BYTES = 3 << 20

_ARCHIVE_NAME = "civicsky-library.zip"

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def iter_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of about `target_size`, exceeding it by less than their last element's size.

    Unused memory is released to the OS between slices. Otherwise a reused worker would retain the peak
    Arrow and NumPy allocations of every operator it has run.
    """
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*slice_starts, len(sizes)]):
        yield slice(start, end)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_BYTES` of text. The `text` column must be non-null."""
    for batch in batches:
        for row_slice in iter_slices(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    output_schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column name to values."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(run, output_schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., ColumnBatch],
    output_schema: str,
    *extra_cols: str,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of `text` and `extra_cols`, returning a struct column.

    All other columns stay in the JVM.
    """
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def run(*columns: pa.Array) -> pa.Array:
        row_slices = iter_slices(pc.binary_length(columns[0]).to_numpy(), SLICE_BYTES)
        results = (
            func(*(column[row_slice] for column in columns)) for row_slice in row_slices
        )
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return F.arrow_udf(run, output_schema)(text_or_empty(), *extra_cols)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package once per application so executors can import it without installing it."""
    package_dir = Path(civicsky.__file__).parent
    sc = spark.sparkContext
    # If the package is not a directory, it came from a --py-files archive that executors already have.
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_application_folder(spark))
    folder.create(_ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
