"""Surrogates made from other surrogates, as a recipe table says: blends, stacks and fallbacks.

A recipe may blend others linearly (``0.5*Residents+0.5*Dwellings``), stack those of several domains
(``Residents[USA];Residents[CAN]``) and name up to three fallbacks for regions that it lacks. Its inputs may be blends
or stacks themselves, so recipes are worked off in the order in which they need each other. Recipes are configuration:
their few rows are read on the driver, while the surrogates' rows only meet in joins and aggregations keyed by region.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Domain and code, which name a surrogate.
Name = tuple[str, int]

#: Columns of the rows that are combined. The source is the computed surrogate or blend that a row comes from.
COLUMNS = ["domain", "code", "source_domain", "source_code", "region_id", "col", "row", "frac", "numer", "denom"]


@dataclass
class Inputs:
    """What one recipe is made from. An input that no recipe stands for is None."""

    terms: list[tuple[float | None, Name | None]] = field(default_factory=list)
    parts: list[Name | None] = field(default_factory=list)
    fallbacks: list[Name | None] = field(default_factory=list)

    @property
    def made_from(self) -> list[Name | None]:
        return [name for _, name in self.terms] + self.parts


def in_order(recipes: dict[Name, Inputs], wanted: Iterable[Name]) -> tuple[list[list[Name]], set[Name]]:
    """The blends and stacks that ``wanted`` recipes and their fallbacks need, in steps that need only earlier ones.

    The second result names recipes that need themselves, in a circle; they are in no step.
    """
    step: dict[Name, int] = {}
    circular: set[Name] = set()

    def visit(name: Name | None, above: tuple[Name, ...]) -> int:
        if name in above:
            circular.update(above[above.index(name):])
            return 0
        if name is None or name not in recipes or not recipes[name].made_from:
            return 0
        if name not in step:
            step[name] = 1 + max(visit(other, (*above, name)) for other in recipes[name].made_from)
        return step[name]

    for name in wanted:
        for needed in (name, *(recipes[name].fallbacks if name in recipes else [])):
            visit(needed, ())
    steps = [[n for n, s in step.items() if s == i and n not in circular] for i in range(1, max(step.values(), default=0) + 1)]
    return steps, circular


def _configured(rows: DataFrame, links: list[tuple], schema: str) -> DataFrame:
    """``rows`` joined to configuration rows that name their surrogate as (domain, code)."""
    return rows.join(F.broadcast(rows.sparkSession.createDataFrame(links, f"domain string, code int, {schema}")), ["domain", "code"])


def blended(rows: DataFrame, recipes: dict[Name, Inputs]) -> DataFrame:
    """Linear blends: ``frac = Σ coefficient · frac`` in regions that every term has.

    A cell that a term lacks counts 0 there. Numerators and denominators are null. A recipe with an unknown term has no rows.
    """
    links = [(*source, *name, place, float(coef), len(r.terms)) for name, r in recipes.items()
             if all(s and c is not None for c, s in r.terms) for place, (coef, source) in enumerate(r.terms)]
    met = _configured(rows, links, "to_domain string, to_code int, place int, coef double, n_terms int")
    region = Window.partitionBy("to_domain", "to_code", "region_id")
    complete = met.withColumn("present", F.size(F.collect_set("place").over(region))).where("present = n_terms")
    sums = complete.groupBy("to_domain", "to_code", "region_id", "col", "row").agg(F.sum(F.col("coef") * F.col("frac")).alias("frac"))
    none = F.lit(None).cast("double")
    return sums.select(F.col("to_domain").alias("domain"), F.col("to_code").alias("code"), F.col("to_domain").alias("source_domain"),
                       F.col("to_code").alias("source_code"), "region_id", "col", "row", "frac", none.alias("numer"), none.alias("denom"))


def stacked(rows: DataFrame, recipes: dict[Name, Inputs]) -> DataFrame:
    """Stacks: all rows of every part under the recipe's own domain and code; unknown parts add none."""
    links = [(*part, *name) for name, r in recipes.items() for part in dict.fromkeys(r.parts) if part]
    met = _configured(rows, links, "to_domain string, to_code int")
    return met.select(F.col("to_domain").alias("domain"), F.col("to_code").alias("code"), *COLUMNS[2:])


def filled(rows: DataFrame, recipes: dict[Name, Inputs], wanted: Collection[Name]) -> DataFrame:
    """The ``wanted`` surrogates; a region without rows takes all rows of its first fallback that has any.

    Fallbacks are read as they are, without their own. In a stack, regions of different domains are different
    even if their keys are the same; elsewhere the key alone tells regions.
    """
    links = []
    for name in wanted:
        r = recipes.get(name, Inputs())
        levels = dict.fromkeys([name, *filter(None, r.fallbacks)])
        links += [(*source, *name, level, bool(r.parts)) for level, source in enumerate(levels)]
    met = _configured(rows, links, "to_domain string, to_code int, level int, of_stack boolean")
    region = Window.partitionBy("to_domain", "to_code", "region_id", F.when(F.col("of_stack"), F.col("source_domain")))
    first = met.withColumn("first", F.min("level").over(region)).where("level = first")
    return first.select(F.col("to_domain").alias("domain"), F.col("to_code").alias("code"), *COLUMNS[2:])


def combine(rows: DataFrame, recipes: dict[Name, Inputs], wanted: Collection[Name], threshold: float | None = 0.0005,
            fill: bool = True) -> DataFrame:
    """The ``wanted`` surrogates, finished from computed ones: blends and stacks made, then missing regions filled.

    ``rows`` has domain, code, region_id, col, row, frac, numer and denom. Rows with a denominator below
    ``threshold`` count as absent. A recipe that is a blend or a stack takes no rows of its own from ``rows``. The
    result adds ``source_domain`` and ``source_code``, the surrogate that a row was taken from.
    """
    if threshold is not None:
        rows = rows.where(~F.coalesce(F.col("denom") < threshold, F.lit(False)))
    ready = rows.withColumns({"source_domain": F.col("domain"), "source_code": F.col("code")}).select(COLUMNS)
    derived = [name for name, r in recipes.items() if r.made_from]
    if derived:
        own = F.broadcast(rows.sparkSession.createDataFrame(derived, "domain string, code int"))
        ready = ready.join(own, ["domain", "code"], "left_anti")
    for step in in_order(recipes, wanted)[0]:
        now = {name: recipes[name] for name in step}
        blends, stacks = {n: r for n, r in now.items() if r.terms}, {n: r for n, r in now.items() if r.parts}
        made = [f(ready, r) for f, r in ((blended, blends), (stacked, stacks)) if r]
        for new in made:
            ready = ready.unionByName(new)
    if fill:
        return filled(ready, recipes, wanted)
    return filled(ready, {n: Inputs(parts=r.parts) for n, r in recipes.items()}, wanted)
