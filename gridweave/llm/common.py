"""What the corpus operators share: stored intermediate tables and Arrow steps over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridweave.session import output_dir, ship_package

#: Texts handed to an operator's Python code at once, in bytes; a longer text comes alone.
CHUNK_BYTES = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads the files, so a lost executor never
    makes Spark repeat the costly steps before.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` (long, from 1) in the given order.

    The rows are sorted over all tasks and stored; the numbers of rows in the tasks before give each
    task's first rank.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = stored(rows.orderBy(*order).select("*", F.spark_partition_id().alias("_task"), place.alias("_place")), "ranked")
    before = F.sum("count").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = placed.groupBy("_task").count().select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(tasks), "_task").select(*rows.columns, (F.col("_before") + F.col("_place") + 1).alias("rank"))


def in_remainder(doc_id: Column, divisor: int, remainder: int) -> Column:
    """Whether the CRC-32 of an id written as text leaves ``remainder``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor == remainder


def chunks(batches: Iterable[pa.RecordBatch], size: str = "text") -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that the ``size`` column of each holds about ``CHUNK_BYTES`` at most."""
    for batch in batches:
        held = batch.column(batch.schema.get_field_index(size))
        lengths = pa.compute.fill_null(pa.compute.binary_length(held), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, n in enumerate(lengths):
            if total + n > CHUNK_BYTES and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += int(n)
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """Run an Arrow step over ``df`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(step, schema)


def filter_texts(df: DataFrame, test: Callable[[], Callable[[bytes | None], bool]]) -> DataFrame:
    """The rows whose ``text`` (UTF-8) passes a test, in the pass that reads them: nothing is shuffled.

    ``test`` makes the test, once in each task.
    """
    place = df.columns.index("text")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = test()
        for batch in chunks(batches):
            yield batch.filter(pa.array([passes(t.as_py()) for t in batch.column(place).cast(pa.binary())], pa.bool_()))

    return map_texts(df, step, df.schema)
