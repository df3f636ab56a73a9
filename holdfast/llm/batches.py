"""Helpers for passing text and arrays between Spark and executor-side NumPy code in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from holdfast.functions.columns import quoted
from holdfast.sources.workspace import materialize, shuffles_released

# Sized so that the intermediate arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20
_VALUES_PER_CHUNK = 512


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains a dot."""
    return col(quoted(name))


def text_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty. Using bytes avoids task failures on malformed text."""
    return coalesce(column(col_name).cast("string"), lit("")).cast("binary")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes rows even when ids are null or duplicated.

    Rows share a key only if both the id and the text match. The fields are nullable to match the schema of a
    materialized key, so joins need no cast and the next step can reuse the partitioning.
    """
    fields = {
        "id": (id_col, column(id_col)),
        "text_hash": (text_col, xxhash64(text_bytes(text_col))),
    }
    return F.struct(
        *[
            when(column(col_name).isNotNull(), value).alias(field)
            for field, (col_name, value) in fields.items()
        ]
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: struct_df[temp_col][name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def build_output_schema(
    df: DataFrame, passthrough_col: str, extra_ddl: str
) -> StructType:
    """Build a schema of `passthrough_col`, with its type from `df`, followed by the columns in `extra_ddl`."""
    return StructType(
        [
            StructField(passthrough_col, df.schema[passthrough_col].dataType),
            *StructType.fromDDL(extra_ddl),
        ]
    )


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint an expensive result to shared storage so it survives executor loss, and release its shuffle files."""
    with shuffles_released(df.sparkSession):
        return materialize(df, purpose, compression="zstd")


def slices_by_size(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of byte strings into slices of about `max_bytes`. Individual values are never split."""
    sizes = pc.binary_length(values).to_numpy() + np.int64(1)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], col_name: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `max_bytes` of data in `col_name`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_size(batch[col_name], max_bytes)
    )


def text_udf(
    func: Callable[..., Mapping[str, Any]], return_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per text.

    `func` receives a slice of the texts as a list of bytes, and the matching slice of each additional argument as an
    Arrow array. It returns one sequence for each field in `return_ddl`.
    """
    return_type = StructType.fromDDL(return_ddl)
    fields = list(to_arrow_schema(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        texts, *extra_args = columns
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in slices_by_size(texts):
            result = func(
                texts[row_slice].to_pylist(), *(arg[row_slice] for arg in extra_args)
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(result[f.name], f.type) for f in fields], fields=fields
                )
            )
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, min_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `key_col` into tables of slightly over `min_rows`, never splitting a key across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start and sum(map(len, buffered)) + last_group_start >= min_rows:
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered, batch = [], batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def pack_segments(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment `values[bounds[i]:bounds[i + 1]]` into one binary value that is opaque to Spark."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def unpack_segments(
    segments: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and bounds passed to `pack_segments`."""
    segments = segments.cast(pa.large_binary())
    segments = (
        segments.combine_chunks() if isinstance(segments, pa.ChunkedArray) else segments
    )
    _, offsets, data = segments.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        segments.offset : segments.offset + len(segments) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


PARTIAL_SUM_SCHEMA = "strip int, numbers binary"


def to_partial_sum_batch(partial_sum: np.ndarray) -> pa.RecordBatch:
    """Encode a task's partial sum array as `PARTIAL_SUM_SCHEMA` rows for `merge_partial_sums`."""
    padded = np.pad(partial_sum.ravel(), (0, -partial_sum.size % _VALUES_PER_CHUNK))
    bounds = np.arange(0, padded.size + 1, _VALUES_PER_CHUNK)
    chunks = {
        "strip": np.arange(len(bounds) - 1, dtype=np.int32),
        "numbers": pack_segments(padded, bounds),
    }
    return pa.record_batch(chunks).filter(
        padded.reshape(-1, _VALUES_PER_CHUNK).any(axis=1)
    )


def merge_partial_sums(
    partial_sums_df: DataFrame, shape: Sequence[int], dtype: type
) -> np.ndarray:
    """Sum the per-task arrays chunk by chunk on the executors, collecting only the final total to the driver."""

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            chunks = unpack_segments(batch["numbers"], dtype)[0].reshape(
                -1, _VALUES_PER_CHUNK
            )
            for chunk_id, values in zip(batch["strip"].to_pylist(), chunks):
                totals[chunk_id] = totals.get(chunk_id, np.float64(0)) + values
        if totals:
            packed_sums = [total.astype(dtype).tobytes() for total in totals.values()]
            yield pa.record_batch(
                {"strip": pa.array(list(totals), pa.int32()), "numbers": packed_sums}
            )

    with shuffles_released(partial_sums_df.sparkSession):
        chunk_sums = (
            partial_sums_df.repartition("strip")
            .mapInArrow(sum_chunks, PARTIAL_SUM_SCHEMA)
            .collect()
        )
    size = int(np.prod(shape))
    total = np.zeros((-(-size // _VALUES_PER_CHUNK), _VALUES_PER_CHUNK), dtype)
    for chunk_id, values in chunk_sums:
        total[chunk_id] = np.frombuffer(values, dtype)
    return total.ravel()[:size].reshape(shape)
