"""Reading the Parquet tables of a workload folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridweave.session import ship_package


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a coarsely split layer over all task slots before per-record work.

    A layer stored in few large files arrives in few partitions, and its
    geometry work (projection, measures, cutting) would run in few tasks; it
    is repartitioned (by ``key`` if given). A layer already split at least as
    finely as the cluster is left alone, so large inputs pay no extra shuffle.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n, key) if key else df.repartition(n)


class Tables:
    """Lazy access to ``<folder>/<name>.parquet`` tables.

    Tables with a ``geom`` column are spread over the cluster's task slots
    when they arrive coarsely split (see ``spread``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        ship_package(spark)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def exists(self, name: str) -> bool:
        """Whether the table is there, on any file system that Spark reads."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def __call__(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return spread(df) if "geom" in df.columns else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self(name)
