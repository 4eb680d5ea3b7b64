"""Shuffle large DataFrames as compressed columnar blocks.

Spark's shuffle format is row-based and uses at least eight bytes per value, several times the size
of the same data in Parquet. This module serializes each target partition's rows as Parquet instead.
"""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id
from pyspark.sql.types import NumericType

from kerbside.functions.sql import quoted, to_ddl_schema

# Pickle this module by value so that executors need PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A map task buffers this many bytes of rows before splitting them into blocks.
_BUFFER_BYTES = 64 * 1024 * 1024
# Fewer rows than this do not justify the Parquet footer overhead and are shuffled unpacked.
_MIN_BLOCK_ROWS = 128
_MAX_BLOCK_ROWS = 20_000
# Dictionary encoding pays off if each value occurs at least this often per block, on average.
_MIN_REPEATS = 2

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "write_statistics": False,
    "store_schema": False,
}

# Like numeric types, these round-trip losslessly through Arrow and Parquet.
_PRIMITIVE_TYPES = ("string", "binary", "boolean", "date", "timestamp", "timestamp_ntz")


def repartition_in_blocks(rows: DataFrame, num_partitions: int, by: str) -> DataFrame:
    """Repartition like ``rows.repartitionById(num_partitions, by)``, shuffling far fewer bytes.

    Spark still knows the output partitioning, so groupings that include ``by`` need no further
    shuffle. Schemas with nested or uncommon types fall back to a regular row-based shuffle.
    """
    data_types = (field.dataType for field in rows.schema)
    if not all(
        isinstance(t, NumericType) or t.simpleString() in _PRIMITIVE_TYPES
        for t in data_types
    ):
        return rows.repartitionById(num_partitions, quoted(by))
    payload_types = {name: dtype for name, dtype in rows.dtypes if name != by}
    row_array_type = f"array<struct<{to_ddl_schema(payload_types.items())}>>"
    row_expr = f"struct({', '.join(map(quoted, payload_types))})"
    # Unpack each block in its own window: a plain Python function would lose the partitioning.
    block_window = Window.partitionBy("_task", "block_id")
    unpacked_rows = arrow_udf(_unpack_blocks, row_array_type)("block", "loose").over(
        block_window
    )
    return (
        rows.selectExpr(f"{quoted(by)} AS _task", f"{row_expr} AS _row")
        .mapInArrow(_pack_batches, f"_task int, block binary, loose {row_array_type}")
        .withColumn("block_id", monotonically_increasing_id())
        .repartitionById(num_partitions, "_task")
        .select("_task", unpacked_rows.alias("_rows"))
        .selectExpr(f"_task AS {quoted(by)}", "inline(_rows)")
        .selectExpr(*map(quoted, rows.columns))
    )


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield from _build_blocks(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _build_blocks(buffer)


def _build_blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).sort_by("_task")
    start = 0
    for count in rows["_task"].value_counts().field("counts").to_pylist():
        partition_rows = rows.slice(start, count)
        start = start + count
        yield from map(_block, partition_rows.to_batches(_MAX_BLOCK_ROWS))


def _block(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Pack rows that share a target partition into a single-row batch."""
    values, block = rows["_row"], None
    if len(values) >= _MIN_BLOCK_ROWS:
        table = pa.Table.from_struct_array(values)
        sink = pa.BufferOutputStream()
        parquet.write_table(table, sink, **_PARQUET_OPTIONS, **_choose_encodings(table))
        values = pa.array([], values.type)
        block = sink.getvalue().to_pybytes()
    loose = pa.ListArray.from_arrays([0, len(values)], values)
    columns = {
        "_task": rows["_task"][:1],
        "block": pa.array([block], pa.binary()),
        "loose": loose,
    }
    return pa.record_batch(columns)


def _choose_encodings(rows: pa.Table) -> dict[str, object]:
    """Delta-encode high-cardinality timestamps and int64s, where a dictionary would not help."""
    candidates = (
        f.name
        for f in rows.schema
        if pa.types.is_timestamp(f.type) or f.type == pa.int64()
    )
    delta_columns = [
        name
        for name in candidates
        if len(rows[name].unique()) * _MIN_REPEATS > len(rows)
    ]
    return {
        "use_dictionary": [
            name for name in rows.column_names if name not in delta_columns
        ],
        "column_encoding": dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
    }


def _unpack_blocks(blocks: pa.Array, loose: pa.Array) -> pa.Scalar:
    """Decode Parquet blocks and return their rows, with the unpacked ``loose`` rows, as one list."""
    chunks = [loose.flatten()]
    schema = pa.schema(loose.type.value_type)
    for block in blocks.drop_null():
        rows = parquet.ParquetFile(pa.BufferReader(block.as_buffer())).read(
            use_threads=False
        )
        chunks += rows.cast(schema).to_struct_array().chunks
    rows = pa.concat_arrays(chunks)
    return pa.ListArray.from_arrays([0, len(rows)], rows)[0]
