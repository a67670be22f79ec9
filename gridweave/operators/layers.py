"""Layer preparation: reprojection, measures, densities, derived weights, keys and filters.

All of these are narrow column expressions, so a scan followed by any chain
of them is one stage with filters and column pruning pushed to the reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweave.functions import measure as M
from gridweave.functions.projection import transform_geometry
from gridweave.model import Crs, geometry_kind


def reproject(layer: DataFrame, source: Crs, target: Crs, geom: str = "geom") -> DataFrame:
    """Move every vertex of ``geom`` from ``source`` to ``target`` coordinates."""
    kind = geometry_kind(layer, geom)
    return layer.withColumn(geom, transform_geometry(F.col(geom), kind, source, target))


def measure_of(layer: DataFrame, geom: str = "geom") -> Column:
    kind = geometry_kind(layer, geom)
    if kind == "polygon":
        return M.polygon_area(F.col(geom))
    if kind == "line":
        return M.line_length(F.col(geom))
    return F.size(F.col(geom)).cast("double")


def with_measure(layer: DataFrame, name: str = "measure", geom: str = "geom") -> DataFrame:
    """Planar area (holes subtracted, ring direction ignored) or length of each feature."""
    return layer.withColumn(name, measure_of(layer, geom))


def clean_number(c: Column) -> Column:
    """NaN is treated as missing."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def density(attr: Column, measure: Column) -> Column:
    """Attribute per unit measure; null for null or NaN attributes or a zero measure."""
    return F.when(measure != 0, clean_number(attr) / measure)


def with_density(layer: DataFrame, attrs: Iterable[str], measure: str = "measure",
                 suffix: str = "_dens") -> DataFrame:
    """Add ``<attr><suffix>`` = attribute / whole-feature measure for many attributes at once."""
    return layer.withColumns({f"{a}{suffix}": density(F.col(a), F.col(measure)) for a in attrs})


def with_weights(layer: DataFrame, weights: Mapping[str, str | Column]) -> DataFrame:
    """Composite weights from SQL text or columns; one null term makes the weight null."""
    return layer.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in weights.items()})


def county_key(fips: Column, width: int = 5) -> Column:
    """Trim blanks and left-pad with zeros; null when null or blank."""
    t = F.trim(fips)
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(F.lpad(t, width, "0"))


def state_county_key(state: Column, county: Column) -> Column:
    """State code followed by the county code padded to 3 characters; null without a county code."""
    c = F.trim(county)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.concat(F.trim(state), F.lpad(c, 3, "0")))


def as_int(text: Column) -> Column:
    """Trimmed text read as an integer; null when null, blank or not an integer."""
    return _try_int(F.trim(text))


def _try_int(t: Column) -> Column:
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def select_where(layer: DataFrame, where: str | Column | None) -> DataFrame:
    """Keep features satisfying a SQL predicate (a comparison with null is not true)."""
    if where is None or (isinstance(where, str) and not where.strip()):
        return layer
    cond = F.expr(where) if isinstance(where, str) else where
    return layer.where(F.coalesce(cond, F.lit(False)))


def rule_condition(include: Mapping[str, Sequence] | None = None,
                   exclude: Mapping[str, Sequence] | None = None,
                   ranges: Mapping[str, tuple] | None = None,
                   patterns: Mapping[str, str] | None = None) -> Column:
    """AND of rule lists: value lists, negated lists, inclusive ranges and ``*`` wildcards.

    Include, range and pattern rules fail on null; an exclude rule passes on null.
    """
    cond = F.lit(True)
    for c, values in (include or {}).items():
        cond = cond & F.coalesce(F.col(c).isin(list(values)), F.lit(False))
    for c, values in (exclude or {}).items():
        cond = cond & F.coalesce(~F.col(c).isin(list(values)), F.lit(True))
    for c, (lo, hi) in (ranges or {}).items():
        part = F.lit(True)
        if lo is not None:
            part = part & (F.col(c) >= F.lit(lo))
        if hi is not None:
            part = part & (F.col(c) <= F.lit(hi))
        cond = cond & F.coalesce(part, F.lit(False))
    for c, pattern in (patterns or {}).items():
        regex = "^" + "".join(".*" if ch == "*" else _re_escape(ch) for ch in pattern) + "$"
        cond = cond & F.coalesce(F.col(c).rlike(regex), F.lit(False))
    return cond


def _re_escape(ch: str) -> str:
    return "\\" + ch if ch in r".^$+?{}[]\|()" else ch


def select_rules(layer: DataFrame, **rules) -> DataFrame:
    return layer.where(rule_condition(**rules))


def keep_kind(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Collapse repeated consecutive vertices and keep only real parts; drop rows left with none.

    Lines keep paths with two or more distinct vertices; polygons keep rings
    with three or more; points keep members.
    """
    kind = geometry_kind(layer, geom)

    def dedupe(path: Column) -> Column:
        return F.filter(path, lambda p, i: (i == 0) | (p != F.get(path, i - 1)))

    g = F.col(geom)
    if kind == "line":
        kept = F.filter(F.transform(g, dedupe), lambda p: F.size(p) >= 2)
    elif kind == "polygon":
        kept = F.filter(F.transform(g, lambda part: F.filter(F.transform(part, dedupe), lambda r: F.size(r) >= 3)),
                        lambda part: F.size(part) > 0)
    else:
        kept = g
    return layer.withColumn(geom, kept).where(F.col(geom).isNotNull() & (F.size(F.col(geom)) > 0))


def region_layer(counties: DataFrame, domain: str | None = None, key: str = "geoid") -> DataFrame:
    """Regions keyed by the trimmed key; rows sharing a key pool. Optionally one domain only."""
    df = counties
    if domain is not None:
        df = df.where(F.col("domain") == domain)
    return df.select(F.trim(F.col(key)).alias("region_id"), "domain", "geom").where(F.col("geom").isNotNull())
