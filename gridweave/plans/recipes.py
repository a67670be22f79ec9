"""Recipe configuration: which surrogates to make, from which layer, weight and filter, and how to finish them.

The recipe table is a spreadsheet export: padded, mixed-case text, a
commented-out row, blank or ``NONE`` weights. These jobs turn it into clean
rows, split merge formulas into weighted terms, list fallback chains and
check the recipes before a run. Names are matched without case within a
domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweave.operators.combine import Inputs, Name
from gridweave.sources.tables import Tables

# A merge formula splits only at a '+' that starts a new "number *" term,
# since surrogate names may themselves contain '+', '-' and digits.
TERM_SPLIT = r"\+(?=\s*[0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?\s*\*)"
TERM_PARTS = r"^\s*([0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?)\s*\*\s*(.*?)\s*(?:\[\s*([^\]]*?)\s*\])?\s*$"

# A surrogate's name, optionally of another domain.
NAME_PARTS = r"^\s*(.*?)\s*(?:\[\s*([^\]]*?)\s*\])?\s*$"


def _blank_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def _yes(c: Column) -> Column:
    return F.coalesce(F.upper(F.trim(c)) == "YES", F.lit(False))


def _int_text(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def selected(recipes: DataFrame) -> DataFrame:
    """Recipe rows not commented out, cleaned: one row per selected row."""
    r = recipes.where(~F.coalesce(F.trim("domain").startswith("#"), F.lit(False)))
    attr = _blank_null(F.col("weight_attribute"))
    return r.select(
        "recipe_line",
        F.trim("domain").alias("domain"),
        F.trim("surrogate").alias("name"),
        _int_text(F.col("surrogate_code")).alias("code"),
        F.lower(_blank_null(F.col("weight_shapefile"))).alias("weight_layer"),
        F.when(F.upper(attr) != "NONE", F.lower(attr)).alias("weight_attribute"),
        _blank_null(F.col("filter_function")).alias("filter"),
        _blank_null(F.col("merge_function")).alias("merge"),
        _blank_null(F.col("pg_script")).alias("template"),
        _yes(F.col("generate")).alias("generate"),
        _yes(F.col("quality_assurance")).alias("qa"),
        _blank_null(F.col("secondary_surrogate")).alias("fallback_1"),
        _blank_null(F.col("tertiary_surrogate")).alias("fallback_2"),
        _blank_null(F.col("quarternary_surrogate")).alias("fallback_3"),
        F.col("surrogate_code").alias("code_text"),
        _blank_null(F.col("weight_shapefile")).alias("weight_shapefile"),
    )


def name_index(sel: DataFrame) -> DataFrame:
    """``lookup_domain, lookup_name, code``: the code of each (domain, name), names without case."""
    return (sel.groupBy(F.upper("domain").alias("lookup_domain"), F.lower("name").alias("lookup_name"))
            .agg(F.min("code").alias("code")))


def _resolve(rows: DataFrame, sel: DataFrame, domain: str, name: str) -> DataFrame:
    idx = name_index(sel)
    return (rows.join(idx, (F.upper(rows[domain]) == idx["lookup_domain"])
                      & (F.lower(rows[name]) == idx["lookup_name"]), "left")
            .withColumn("known", F.col("lookup_name").isNotNull()).drop("lookup_domain", "lookup_name"))


def merge_terms(sel: DataFrame) -> DataFrame:
    """One row per weighted term of each merge formula, its name resolved to a code; ``known`` tells whether a recipe has that name."""
    exploded = (sel.where(F.col("merge").isNotNull())
                .select("recipe_line", F.col("domain").alias("recipe_domain"),
                        F.posexplode(F.split("merge", TERM_SPLIT)).alias("pos", "text")))
    terms = exploded.select(
        "recipe_line", (F.col("pos") + 1).cast("int").alias("term"),
        F.regexp_extract("text", TERM_PARTS, 1).try_cast("double").alias("coef"),
        F.trim(F.regexp_extract("text", TERM_PARTS, 2)).alias("name"),
        F.coalesce(_blank_null(F.regexp_extract("text", TERM_PARTS, 3)), F.col("recipe_domain")).alias("domain"))
    return _resolve(terms, sel, "domain", "name").select("recipe_line", "term", "coef", "name", "domain", "code", "known")


def fallback_chains(sel: DataFrame) -> DataFrame:
    """One row per fallback of each recipe, in order (levels 1 to 3), resolved to codes of the same domain."""
    levels = F.array(*[F.struct(F.lit(i).alias("level"), F.col(f"fallback_{i}").alias("name")) for i in (1, 2, 3)])
    rows = (sel.select("recipe_line", "domain", F.explode(levels).alias("f"))
            .where(F.col("f.name").isNotNull())
            .select("recipe_line", "domain", F.col("f.level").alias("level"), F.col("f.name").alias("name")))
    return _resolve(rows, sel, "domain", "name").select("recipe_line", "level", "name", "code", "known")


def recipe_inputs(sel: DataFrame) -> dict[Name, Inputs]:
    """What every selected recipe is made from: the terms of its blend or the parts of its stack, and its fallbacks.

    Parts are separated by ``;``. Any input may name another domain, as ``name[DOMAIN]``. Recipes without a code are
    left out. Reads the recipe table on the driver.
    """
    is_stack = F.coalesce(F.col("merge").contains(";"), F.lit(False))
    terms = merge_terms(sel.withColumn("merge", F.when(~is_stack, F.col("merge"))))
    listed = [sel.where(is_stack).select("recipe_line", "domain", F.lit("part").alias("kind"), F.posexplode(F.split("merge", ";")).alias("place", "text")),
              sel.select("recipe_line", "domain", F.lit("fallback").alias("kind"), F.posexplode(F.array("fallback_1", "fallback_2", "fallback_3")).alias("place", "text"))]
    named = listed[0].unionByName(listed[1]).where(F.trim("text") != "").select(
        "recipe_line", "kind", "place", F.regexp_extract("text", NAME_PARTS, 1).alias("name"),
        F.coalesce(_blank_null(F.regexp_extract("text", NAME_PARTS, 2)), F.col("domain")).alias("domain"))
    rows = (terms.select("recipe_line", F.lit("term").alias("kind"), F.col("term").alias("place"), "coef", F.upper("domain").alias("domain"), "code")
            .unionByName(_resolve(named, sel, "domain", "name").select("recipe_line", "kind", "place", F.upper("domain").alias("domain"), "code"), allowMissingColumns=True))
    found = {r["recipe_line"]: ((r["domain"].upper(), r["code"]), Inputs()) for r in sel.where("code is not null").select("recipe_line", "domain", "code").collect()}
    for r in sorted(rows.collect(), key=lambda r: (r["recipe_line"], r["place"])):
        if r["recipe_line"] in found:
            inputs = found[r["recipe_line"]][1]
            source = None if r["code"] is None else (r["domain"], r["code"])
            if r["kind"] == "term":
                inputs.terms.append((r["coef"], source))
            else:
                (inputs.parts if r["kind"] == "part" else inputs.fallbacks).append(source)
    return dict(found.values())


def validation(sel: DataFrame, catalog: DataFrame) -> DataFrame:
    """Problems of the recipes marked for generation: one row per (recipe_line, problem)."""
    checked = sel.where("generate")
    layers = catalog.select(F.lower(F.trim("layer_name")).alias("layer")).distinct()
    bad_code = checked.where(F.col("code").isNull()).select("recipe_line", F.lit("bad_code").alias("problem"))
    unknown_layer = (checked.where(F.col("weight_layer").isNotNull())
                     .join(layers, F.col("weight_layer") == F.col("layer"), "left_anti")
                     .select("recipe_line", F.lit("unknown_layer").alias("problem")))
    no_source = (checked.where(F.col("weight_layer").isNull() & F.col("merge").isNull())
                 .select("recipe_line", F.lit("no_source").alias("problem")))
    chains = fallback_chains(sel).join(checked.select("recipe_line"), "recipe_line", "left_semi")
    unknown_fallback = (chains.where(~F.col("known"))
                        .select("recipe_line", F.lit("unknown_fallback").alias("problem")))
    terms = merge_terms(sel).join(checked.select("recipe_line"), "recipe_line", "left_semi")
    unknown_term = (terms.where(~F.col("known"))
                    .select("recipe_line", F.lit("unknown_merge_term").alias("problem")))
    return (bad_code.unionByName(unknown_layer).unionByName(no_source)
            .unionByName(unknown_fallback).unionByName(unknown_term).distinct())


# ----------------------------------------------------------------------------- jobs

def _selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selected(Tables(spark, tables_dir).surrogate_recipes)


def recipe_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean recipe rows: trimmed, case-folded, commented rows dropped, flags as booleans."""
    return _selected(spark, tables_dir).select(
        "recipe_line", "domain", "name", "code", "weight_layer", "weight_attribute", "filter", "merge",
        "template", "generate", "qa")


def recipe_merge_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted terms of every merge formula with their codes."""
    return merge_terms(_selected(spark, tables_dir)).drop("known")


def recipe_fallback_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback surrogates of every recipe, in order, with their codes."""
    return fallback_chains(_selected(spark, tables_dir)).drop("known")


def recipe_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems found in the recipes marked for generation."""
    t = Tables(spark, tables_dir)
    return validation(selected(t.surrogate_recipes), t.layer_catalog)


#: The clean recipe rows, stated in SQL (used to test ``recipe_selection``).
RECIPE_SELECTION_SQL = """
SELECT recipe_line, trim(domain) AS domain, trim(surrogate) AS name,
       CASE WHEN regexp_full_match(trim(surrogate_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(surrogate_code) AS INTEGER) END AS code,
       lower(nullif(trim(weight_shapefile), '')) AS weight_layer,
       CASE WHEN upper(nullif(trim(weight_attribute), '')) <> 'NONE' THEN lower(trim(weight_attribute)) END AS weight_attribute,
       nullif(trim(filter_function), '') AS filter, nullif(trim(merge_function), '') AS merge,
       nullif(trim(pg_script), '') AS template,
       coalesce(upper(trim(generate)) = 'YES', false) AS generate,
       coalesce(upper(trim(quality_assurance)) = 'YES', false) AS qa
FROM surrogate_recipes
WHERE NOT coalesce(starts_with(trim(domain), '#'), false)
"""

#: Fallback chains with codes, stated in SQL (used to test ``recipe_fallback_chains``).
RECIPE_FALLBACK_CHAINS_SQL = """
WITH sel AS (
  SELECT recipe_line, trim(domain) AS domain, trim(surrogate) AS name,
         CASE WHEN regexp_full_match(trim(surrogate_code), '[+-]?[0-9]+') THEN TRY_CAST(trim(surrogate_code) AS INTEGER) END AS code,
         nullif(trim(secondary_surrogate), '') AS f1, nullif(trim(tertiary_surrogate), '') AS f2,
         nullif(trim(quarternary_surrogate), '') AS f3
  FROM surrogate_recipes WHERE NOT coalesce(starts_with(trim(domain), '#'), false)),
chain AS (
  SELECT recipe_line, domain, 1 AS level, f1 AS name FROM sel WHERE f1 IS NOT NULL
  UNION ALL SELECT recipe_line, domain, 2, f2 FROM sel WHERE f2 IS NOT NULL
  UNION ALL SELECT recipe_line, domain, 3, f3 FROM sel WHERE f3 IS NOT NULL),
idx AS (SELECT upper(domain) AS d, lower(name) AS n, min(code) AS code FROM sel GROUP BY 1, 2)
SELECT c.recipe_line, CAST(c.level AS INTEGER) AS level, c.name, i.code
FROM chain c LEFT JOIN idx i ON upper(c.domain) = i.d AND lower(c.name) = i.n
"""
