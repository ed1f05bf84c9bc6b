"""Intermediate tables of one run, written where every executor can read them."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import wattlake
from wattlake.sources.workspace import work_dir


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read from there.

    Cuts the lineage: what follows never repeats the work before it, and no
    executor holds the only copy.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold only whole groups, from batches sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1] for k in keys]
        cut = _group_start(batch, keys, last)
        if held and (cut > 0 or [held[-1].column(k)[-1] for k in keys] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut > 0:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _group_start(batch: pa.RecordBatch, keys: list[str], last: list) -> int:
    """First row of the sorted batch that belongs to its last group."""
    low, high = 0, batch.num_rows - 1
    while low < high:
        mid = (low + high) // 2
        if [batch.column(k)[mid] for k in keys] == last:
            high = mid
        else:
            low = mid + 1
    return low


def _with_package(spark: SparkSession) -> None:
    """Put this package's folder on the Python workers' path, so that a driver started
    from a source folder needs no installation beside it."""
    folder = os.path.dirname(os.path.dirname(os.path.abspath(wattlake.__file__)))
    environment = spark.sparkContext.environment
    path = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in path:
        environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, path)])


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow``; a task gives the memory of its batches back when it ends."""
    _with_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def computed(df: DataFrame, name: str, inputs: list[Column], function: Callable[..., dict], schema: str) -> DataFrame:
    """``df`` with a struct column ``name`` that ``function`` makes of whole Arrow columns.

    Only ``inputs`` go to the Python workers; the other columns stay where they are.
    """
    _with_package(df.sparkSession)

    def run(*columns: pa.Array) -> pa.Array:
        made = function(*columns)
        return pa.StructArray.from_arrays([pa.array(c) for c in made.values()], names=list(made))

    # The annotations of a nested function are text here; Spark reads them as types.
    run.__annotations__ = dict.fromkeys(["columns", "return"], pa.Array)
    return df.withColumn(name, F.arrow_udf(run, schema)(*inputs))


def mapped(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``df`` with each Arrow batch turned into the named columns that ``function`` returns."""
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})

    return map_batches(df, run, schema)
