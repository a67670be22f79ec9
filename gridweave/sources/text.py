"""Surrogate text files: reading lines already loaded as rows, and writing one text file per name.

Reading: surrogate files arrive as rows ``file_name, line_no, line``. A data
line is tab-separated ``code, region, col, row, fraction`` optionally followed
by ``!, numerator, denominator``; blank lines and ``#`` lines are not data.

Writing: each file's lines are hashed to one task, sorted by line number and
written by Spark as one part file, which is renamed to the file's name. No
line ever passes through the driver.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def domain_of(file_name: Column) -> Column:
    """Text of the file name before the first ``_``, upper case."""
    return F.upper(F.substring_index(file_name, "_", 1))


def _int(field: Column) -> Column:
    t = F.trim(field)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def _num(field: Column) -> Column:
    t = F.trim(field)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: adds ``kind`` (``skip``, ``good`` or ``bad``) and the parsed fields.

    One trailing carriage return is dropped first. Blank and ``#`` lines are
    ``skip``. A good line has 5 fields, or 8 with ``!`` sixth, integer code,
    column and row, and numbers that parse (exponent notation allowed).
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    f = F.split(text, "\t", -1)
    n = F.size(f)
    code, col, row = _int(F.get(f, 0)), _int(F.get(f, 2)), _int(F.get(f, 3))
    frac = _num(F.get(f, 4))
    numer = F.when(n == 8, _num(F.get(f, 6)))
    denom = F.when(n == 8, _num(F.get(f, 7)))
    shape_ok = (n == 5) | ((n == 8) & (F.trim(F.get(f, 5)) == "!"))
    values_ok = (code.isNotNull() & col.isNotNull() & row.isNotNull() & frac.isNotNull()
                 & ((n == 5) | (numer.isNotNull() & denom.isNotNull())))
    skip = (F.trim(text) == "") | text.startswith("#")
    kind = F.when(skip, "skip").when(shape_ok & values_ok, "good").otherwise("bad")
    return lines.select(
        "file_name", "line_no", text.alias("text"), kind.alias("kind"),
        domain_of(F.col("file_name")).alias("domain"), code.alias("code"),
        F.trim(F.get(f, 1)).alias("region_id"), col.alias("col"), row.alias("row"),
        frac.alias("frac"), numer.alias("numer"), denom.alias("denom"))


def good_rows(lines: DataFrame) -> DataFrame:
    """Surrogate rows of every good data line: ``file_name, line_no, domain, code, region_id, col, row, frac, numer, denom``."""
    return (parse_lines(lines).where(F.col("kind") == "good")
            .select("file_name", "line_no", "domain", "code", "region_id", "col", "row", "frac", "numer", "denom"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines with their file, line number and text."""
    return parse_lines(lines).where(F.col("kind") == "bad").select("file_name", "line_no", "text")


def fixed10(x: Column) -> Column:
    """A number rounded half away from zero to exactly 10 decimals, as text."""
    return F.round(x, 10).cast("decimal(38,10)").cast("string")


def surrogate_line(code: Column, region_id: Column, col: Column, row: Column, frac: Column,
                   numer: Column, denom: Column) -> Column:
    """One tab-separated data line; ``! numer denom`` only when both are present."""
    base = F.concat_ws("\t", code.cast("string"), region_id, col.cast("string"), row.cast("string"), fixed10(frac))
    tail = F.concat_ws("\t", F.lit("!"), numer.cast("string"), denom.cast("string"))
    return F.when(numer.isNotNull() & denom.isNotNull(), F.concat_ws("\t", base, tail)).otherwise(base)


def _hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its file system, so files go wherever the path points (local, HDFS, object store)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def existing_outputs(spark: SparkSession, out_dir: str, names: list[str]) -> list[str]:
    found = []
    for n in names:
        path, fs = _hadoop_path(spark, f"{out_dir.rstrip('/')}/{n}")
        if fs.exists(path):
            found.append(n)
    return found


def write_text_files(lines: DataFrame, out_dir: str, overwrite: bool = False) -> list[str]:
    """Write ``file_name, line_no, line`` rows as text files ``out_dir/<file_name>``, lines in order.

    Each file's lines are hashed to one task, sorted there by line number and
    written by Spark as a single part file; the part file is then renamed to
    its final name through the Hadoop file system (a metadata step: no line
    passes through the driver). A file's size is bounded by the grid and the
    region count, not by the input layers. Fails if any target file exists,
    unless ``overwrite``. Returns the paths written.
    """
    spark = lines.sparkSession
    names = [r[0] for r in lines.select("file_name").distinct().collect()]
    taken = existing_outputs(spark, out_dir, names)
    if taken and not overwrite:
        raise FileExistsError(f"output exists: {', '.join(sorted(taken))}")
    base = out_dir.rstrip("/")
    staging = f"{base}/_staging-{uuid.uuid4().hex}"
    (lines.select(F.col("file_name").alias("_part"), "line_no", "line")
     .repartition("_part").sortWithinPartitions("_part", "line_no")
     .select("_part", "line")
     .write.option("maxRecordsPerFile", 0).partitionBy("_part").text(staging))
    staging_path, fs = _hadoop_path(spark, staging)
    folders = {}
    for status in fs.listStatus(staging_path):
        entry = status.getPath().getName()
        if status.isDirectory() and entry.startswith("_part="):
            folders[_unescape(entry[len("_part="):])] = status.getPath()
    written = []
    for name in names:
        parts = sorted((st.getPath() for st in fs.listStatus(folders[name])
                        if st.getPath().getName().startswith("part-")), key=lambda q: q.getName())
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
        target, _ = _hadoop_path(spark, f"{base}/{name}")
        if fs.exists(target):
            fs.delete(target, False)
        if not fs.rename(parts[0], target):
            raise OSError(f"could not move the written lines of {name} into place")
        written.append(f"{base}/{name}")
    fs.delete(staging_path, True)
    return written


def _unescape(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        if text[i] == "%" and len(text[i + 1:i + 3]) == 2:
            try:
                out.append(chr(int(text[i + 1:i + 3], 16)))
                i += 3
                continue
            except ValueError:
                pass
        out.append(text[i])
        i += 1
    return "".join(out)


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once, so the count pass and the numbering pass see the same rows.

    With the session's checkpoint folder (shared, it survives lost executors)
    the rows are checkpointed there; without one (a local session) they are
    kept in memory and on disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def number_lines(df: DataFrame, order: list[str], name: str = "line_no", start: int = 1,
                 within: str | None = None) -> DataFrame:
    """Dense line numbers in ``order`` without a single-partition window.

    The rows are range-sorted; each sorted partition counts its rows (one
    small row per partition reaches the driver) and the running offsets give
    every row its global position. With ``within`` (a column leading
    ``order``) numbering restarts per value.
    """
    ordered = _materialized(df.orderBy(*order)
                            .withColumn("_pid", F.spark_partition_id())
                            .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted((r[0], r[1]) for r in ordered.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(running)]
        running += n
    offset = F.create_map(*offsets)[F.col("_pid")] if offsets else F.lit(0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = ordered.withColumn("_idx", offset + local).drop("_pid", "_mid")
    if within is None:
        return out.withColumn(name, (F.col("_idx") + start).cast("int")).drop("_idx")
    firsts = out.groupBy(within).agg(F.min("_idx").alias("_first"))
    return (out.join(firsts, within)
            .withColumn(name, (F.col("_idx") - F.col("_first") + start).cast("int")).drop("_idx", "_first"))
