"""Running Python kernels inside Spark tasks, on slices of bounded size."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

import officine
from officine.sources.files import Files, make_unique_path
from officine.sources.scratch import get_shared_folder

SLICE_BYTES = 1 << 20

Columns = Iterable[object]

_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, including those that join later."""
    context = spark.sparkContext
    root = Path(officine.__file__).parent
    # A library that is not a folder was submitted as an archive, which Spark ships by itself.
    if context in _contexts_with_library or not root.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(str(source.relative_to(root.parent)), source.read_bytes())
    files = Files(spark)
    path = (
        make_unique_path(
            files.temporary_folder(get_shared_folder(spark), "library").path, "officine"
        )
        + ".zip"
    )
    files.create_bytes(path, content.getvalue())
    context.addPyFile(files.absolute(path))
    _contexts_with_library.add(context)


def slice_bounds(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive ranges whose sizes add up to at most `budget` plus their last item's."""
    slots = (np.cumsum(sizes) - sizes) // budget
    return pairwise([*np.flatnonzero(np.diff(slots, prepend=-1)).tolist(), len(sizes)])


def _value_lengths(values: pa.Array) -> np.ndarray:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return pc.fill_null(lengths, 0).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `budget` bytes or elements of `column`. Rows are never cut."""
    for batch in batches:
        for start, end in slice_bounds(_value_lengths(batch[column]), budget):
            yield batch.slice(start, end - start)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches wherever the integer column `key` changes. A long run comes in several pieces."""
    for batch in batches:
        keys = batch[key].to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in pairwise(
            [0, *changes.tolist(), len(keys)] if len(keys) else []
        ):
            yield int(keys[start]), batch.slice(start, end - start)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    rows: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Feed each partition to `kernel`, which yields the columns of `schema` as arrays or lists."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        return (_to_record_batch(columns, arrow_schema) for columns in kernel(batches))

    run.__name__ = kernel.__name__
    return rows.mapInArrow(run, schema)


def add_computed_columns(
    rows: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Columns],
    schema: str,
    budget: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, which `kernel` computes from slices of `column`, without a shuffle.

    Every row is kept, and columns that already have one of the new names are replaced. In a text, bytes that are
    not UTF-8 are read as U+FFFD.
    """
    ship_library(rows.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in slice_bounds(_value_lengths(values), budget):
                yield _to_record_batch(
                    kernel(values[start:end]), arrow_schema
                ).to_struct_array()

    run.__name__ = kernel.__name__
    is_text = isinstance(rows.select(column).schema[0].dataType, StringType)
    # The kernels are deterministic. The mark keeps a later filter from running them a second time.
    result = arrow_udf(run, fields).asNondeterministic()(
        make_valid_utf8(column) if is_text else col(column)
    )
    holder = unique_column_name(rows, "_result")
    return (
        rows.withColumn(holder, result)
        .drop(*fields.names)
        .select("*", f"{holder}.*")
        .drop(holder)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `rows` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name
