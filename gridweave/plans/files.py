"""Jobs over surrogate text files: scan, manifest, checks, normalization, stacking and export.

Surrogate files made by earlier runs (or elsewhere) arrive as rows of
``external_surrogate_lines``: ``file_name, line_no, line``. Files written by
these jobs go to ``out_dir`` (by default the session's output folder).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweave.operators import postprocess as P
from gridweave.plans import common as C
from gridweave.session import output_dir
from gridweave.sources import text as X
from gridweave.sources.tables import Tables


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).external_surrogate_lines


def surrogate_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate rows of every good data line; malformed lines are left to ``surrogate_quarantine``."""
    return X.good_rows(_lines(spark, tables_dir))


def surrogate_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed data lines: ``file_name, line_no, text``."""
    return X.quarantine(_lines(spark, tables_dir))


def surrogate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file: domain, code and name from its first ``#SRGDESC=`` line, and its good row count."""
    parsed = X.parse_lines(_lines(spark, tables_dir))
    desc = F.regexp_extract(F.col("text"), r"^#SRGDESC=([^,]*),(.*)$", 0) != ""
    first_desc = F.min_by(F.struct(F.regexp_extract("text", r"^#SRGDESC=([^,]*),(.*)$", 1).alias("c"),
                                   F.regexp_extract("text", r"^#SRGDESC=([^,]*),(.*)$", 2).alias("n")),
                          F.when(desc, F.col("line_no")))
    per_file = parsed.groupBy("file_name").agg(
        first_desc.alias("d"), F.count(F.when(F.col("kind") == "good", 1)).alias("n_rows"),
        F.max(desc.cast("int")).alias("has_desc"))
    code_text = F.trim(F.col("d.c"))
    return per_file.select(
        F.col("file_name").alias("path"), X.domain_of(F.col("file_name")).alias("domain"),
        F.when(F.col("has_desc") == 1, F.when(code_text.rlike(r"^[+-]?[0-9]+$"), code_text.try_cast("int")))
        .alias("code"),
        F.when(F.col("has_desc") == 1, F.trim(F.col("d.n"))).alias("name"),
        F.col("n_rows").cast("long").alias("n_rows"))


def concat_domains(spark: SparkSession, tables_dir: str,
                   parts: Sequence[tuple[str, int]] = (("USA", 201), ("CAN", 201)),
                   domain: str = "NAM", code: int = 201) -> DataFrame:
    """Stack surrogates of several domains into one under a new domain and code."""
    out = P.concatenate(surrogate_scan(spark, tables_dir), parts, domain, code)
    return out.select("file_name", "line_no", "domain", "code", "source_domain", "source_code", "part",
                      "region_id", "col", "row", "frac", "numer", "denom")


def denominator_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.0005) -> DataFrame:
    """Flag rows whose denominator is below the threshold (written as comments on export)."""
    return P.suppressed(surrogate_scan(spark, tables_dir), threshold).select("file_name", "line_no", "suppressed")


def qa_files(spark: SparkSession, tables_dir: str, tolerance: float = P.SUM_TOLERANCE,
             out_dir: str | None = None) -> DataFrame:
    """Per domain, code and region of all files: rows, fraction sum, largest fraction and status.

    Quarantined lines are reported separately as Parquet tables in
    ``out_dir``: ``quarantine`` (file, line number and text of every
    malformed line) and ``quarantine_per_file`` (count per file).
    """
    lines = _lines(spark, tables_dir)
    out_dir = out_dir or output_dir(spark, "qa_files")
    bad = X.quarantine(lines)
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    (spark.read.parquet(os.path.join(out_dir, "quarantine")).groupBy("file_name")
     .agg(F.count("*").alias("n_bad")).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine_per_file")))
    return P.summary(X.good_rows(lines), ["domain", "code", "region_id"], tolerance=tolerance)


def normalize_files(spark: SparkSession, tables_dir: str, tolerance: float = P.SUM_TOLERANCE,
                    out_dir: str | None = None) -> DataFrame:
    """Normalize every file of the run's manifest and write one normalized file per input file.

    Groups are (domain, code, region) across all files; excluded regions,
    zero sums and sums within tolerance are left unchanged. Non-data lines
    are copied as they are.
    """
    t = Tables(spark, tables_dir)
    manifest = surrogate_manifest(spark, tables_dir).select(F.col("path").alias("file_name"))
    lines = t.external_surrogate_lines.join(manifest, "file_name", "left_semi")
    parsed = X.parse_lines(lines)
    good = parsed.where(F.col("kind") == "good")
    group = ["domain", "code", "region_id"]
    factors = P.scale_factors(good, t.region_exclusions, tolerance, group)
    normalized = good.join(factors, group, "left").withColumn("frac", F.col("frac") * F.coalesce("factor", F.lit(1.0)))
    rendered = normalized.select("file_name", "line_no", X.surrogate_line(
        F.col("code"), F.col("region_id"), F.col("col"), F.col("row"), F.col("frac"),
        F.col("numer"), F.col("denom")).alias("line"))
    kept = parsed.where(F.col("kind") != "good").select("file_name", "line_no", F.col("text").alias("line"))
    X.write_text_files(rendered.unionByName(kept), out_dir or output_dir(spark, "normalize_files"),
                       overwrite=True)
    return normalized.select("file_name", "line_no", "domain", "code", "region_id", "frac")


def combined_lines(rows: DataFrame) -> DataFrame:
    """``line_no, line``: ``#GRID`` first, then every row ordered by domain, code, region, cell, file and line."""
    rendered = rows.select("domain", "code", "region_id", "col", "row", "file_name", "line_no", X.surrogate_line(
        F.col("code"), F.col("region_id"), F.col("col"), F.col("row"), F.col("frac"),
        F.col("numer"), F.col("denom")).alias("line"))
    numbered = X.number_lines(rendered.withColumnRenamed("line_no", "src_line"),
                              ["domain", "code", "region_id", "col", "row", "file_name", "src_line"], start=2)
    header = rows.sparkSession.createDataFrame([(1, "#GRID")], "line_no int, line string")
    return header.unionByName(numbered.select("line_no", "line"))


def export_combined(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    file_name: str = "ALL_SURROGATES.txt") -> DataFrame:
    """Write all surrogates of a run into one text file; returns its numbered lines."""
    lines = combined_lines(surrogate_scan(spark, tables_dir)).persist()
    X.write_text_files(lines.withColumn("file_name", F.lit(file_name)),
                       out_dir or output_dir(spark, "export_combined"), overwrite=True)
    return lines


def export_lines(surrogates: DataFrame, suffix: str = "NOFILL", domain: str | None = None) -> DataFrame:
    """``file_name, line_no, line`` of one text file per domain and code, rows ordered by region and cell."""
    rows = surrogates if domain is None else surrogates.withColumn("domain", F.lit(domain))
    rows = rows.withColumn("file_name", F.concat(F.col("domain"), F.lit("_"), F.col("code").cast("string"),
                                                 F.lit(f"_{suffix}.txt")))
    rendered = rows.select("file_name", "region_id", "col", "row", X.surrogate_line(
        F.col("code"), F.col("region_id"), F.col("col"), F.col("row"), F.col("frac"),
        F.col("numer"), F.col("denom")).alias("line"))
    numbered = X.number_lines(rendered, ["file_name", "region_id", "col", "row"], start=2, within="file_name")
    headers = rows.select("file_name").distinct().select("file_name", F.lit(1).alias("line_no"),
                                                           F.lit("#GRID").alias("line"))
    return headers.unionByName(numbered.select("file_name", "line_no", "line"))


def surrogate_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     overwrite: bool = False, grid: str = C.DEFAULT_GRID) -> DataFrame:
    """Write the residents surrogate (USA, 201) as model-ready text; returns the written lines.

    Writing into existing output is an error unless ``overwrite`` is set.
    """
    from gridweave.plans.surrogates import polygon_weighted

    lines = export_lines(polygon_weighted(spark, tables_dir, grid=grid), domain="USA").persist()
    X.write_text_files(lines, out_dir or output_dir(spark, "surrogate_export"), overwrite=overwrite)
    return lines


_PARSED_SQL = """
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM external_surrogate_lines),
d AS (
  SELECT file_name, line_no, string_split(text, chr(9)) AS f FROM l
  WHERE trim(text) <> '' AND NOT starts_with(text, '#')),
p AS (
  SELECT file_name, line_no, len(f) AS n,
    CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS code,
    trim(f[2]) AS region_id,
    CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS col,
    CASE WHEN regexp_full_match(trim(f[4]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4]) AS INTEGER) END AS row,
    CASE WHEN regexp_full_match(trim(f[5]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS frac,
    CASE WHEN len(f) = 8 AND regexp_full_match(trim(f[7]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS numer,
    CASE WHEN len(f) = 8 AND regexp_full_match(trim(f[8]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(f[8]) AS DOUBLE) END AS denom,
    len(f) = 5 OR (len(f) = 8 AND trim(f[6]) = '!') AS shape_ok
  FROM d),
good AS (
  SELECT file_name, line_no, upper(split_part(file_name, '_', 1)) AS domain, code, region_id, col, row, frac, numer, denom
  FROM p
  WHERE shape_ok AND code IS NOT NULL AND col IS NOT NULL AND row IS NOT NULL AND frac IS NOT NULL
    AND (n = 5 OR (numer IS NOT NULL AND denom IS NOT NULL)))
"""

#: Good surrogate rows of the file lines, stated in SQL (used to test ``surrogate_scan``).
SURROGATE_SCAN_SQL = _PARSED_SQL + "SELECT * FROM good"

#: Denominator flags, stated in SQL (used to test ``denominator_threshold``).
DENOMINATOR_THRESHOLD_SQL = _PARSED_SQL + """
SELECT file_name, line_no, coalesce(denom < 0.0005, false) AS suppressed FROM good"""

#: Per-region checks over all files, stated in SQL (used to test ``qa_files``).
QA_FILES_SQL = _PARSED_SQL + """
SELECT domain, code, region_id, count(*) AS n_cells, sum(frac) AS frac_sum, max(frac) AS max_frac,
       CASE WHEN abs(sum(frac) - 1) <= 0.0005 THEN 'ok' ELSE 'not_one' END AS status
FROM good GROUP BY domain, code, region_id"""

#: Stacked domains, stated in SQL (used to test ``concat_domains``).
CONCAT_DOMAINS_SQL = _PARSED_SQL + """
SELECT file_name, line_no, 'NAM' AS domain, 201 AS code, domain AS source_domain, code AS source_code,
       CASE WHEN domain = 'USA' AND code = 201 THEN 1 ELSE 2 END AS part,
       region_id, col, row, frac, numer, denom
FROM good WHERE (domain = 'USA' AND code = 201) OR (domain = 'CAN' AND code = 201)"""
