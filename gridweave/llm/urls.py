"""URL filter: host and path rules, and templates of paths learned from labelled pages.

Each host's paths form a tree of segments. Segments that vary, such as numbers and titles,
become wildcards; what is left are the host's templates. Sibling branches whose labels
do not differ by more than chance are merged. A template is rejected if most of its labelled
pages are bad, after smoothing by its host's rate and the overall one. DataFrame operations only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweave.llm.common import stored

#: Pages below a segment from which it keeps its name, if it has no siblings; as many more for each tenfold of siblings,
#: because among many some stand out by chance.
NAMED_TIMES = 5
#: Labelled pages that a parent's rate counts for in the smoothing; the rate of bad pages above which a template goes.
PRIOR, WORST = 10.0, 0.5
#: Standard errors by which a merged branch may differ from its siblings.
ALIKE = 2.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules``, written host/path, that fits: its host or a subdomain, and a path that starts with its own; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, _, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _shared_start(pages: DataFrame) -> DataFrame:
    """``pages`` with the segments that all of ``NAMED_TIMES`` or more pages below a template share moved to the template.

    Lists of segments sort like words, so what the first and the last have in common all have in common.
    """
    same = F.zip_with("first", "last", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False).cast("int")
    ends = pages.groupBy("host", "template").agg(F.sum("times").alias("all"), F.min("rest").alias("first"), F.max("rest").alias("last"))
    starts = ends.where(F.col("all") >= NAMED_TIMES).select("host", "template", F.when(differs == 0, F.size("first")).otherwise(differs - 1).alias("shared"))
    shared = F.coalesce("shared", F.lit(0))
    return pages.join(stored(starts.where("shared > 0"), "shared"), ["host", "template"], "left").select(
        "host", "path", "times", F.slice("rest", shared + 1, F.size("rest")).alias("rest"),
        F.concat_ws("/", F.array("template"), F.slice("rest", 1, shared)).alias("template"))


def templates(pages: DataFrame) -> DataFrame:
    """``pages`` (host, path, ...) with ``template``: the path with its varying segments as ``*``.

    Goes down the hosts' trees from one branching to the next, so that siblings are those below the same
    template; a long path without branches takes one step. Names are stored before pages look theirs up, so
    Spark can split the pages of a large host over many tasks.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    paths = pages.groupBy("host", "path").agg(F.count("*").alias("times")).select("host", "path", "times", segments.alias("rest"), F.lit("").alias("template"))
    below, done = stored(paths, "paths"), []
    while True:
        below = stored(_shared_start(below), "paths")
        done.append(below.where("size(rest) = 0"))
        below = below.where("size(rest) > 0").withColumn("segment", F.col("rest")[0])
        seen = stored(below.groupBy("host", "template", "segment").agg(F.sum("times").alias("times")), "segments")
        parents = seen.groupBy("host", "template").agg(F.count("*").alias("siblings"), F.sum("times").alias("all")).where(F.col("all") >= NAMED_TIMES)
        if parents.isEmpty():  # nothing further down can keep its name
            done.append(below.withColumn("template", F.concat("template", F.expr("repeat('/*', size(rest))"))))
            break
        enough = F.col("times") >= NAMED_TIMES * (1 + F.log10("siblings"))
        named = stored(seen.join(parents, ["host", "template"]).where(enough).select("host", "template", "segment", F.lit(True).alias("named")), "named")
        general = F.concat("template", F.lit("/"), F.when(F.col("named"), F.col("segment")).otherwise("*"))
        below = stored(below.join(named, ["host", "template", "segment"], "left").select(
            "host", "path", "times", F.expr("slice(rest, 2, size(rest))").alias("rest"), general.alias("template")), "paths")
    found = reduce(DataFrame.union, [d.select("host", "path", F.when(F.col("template") == "", "/").otherwise(F.col("template")).alias("template")) for d in done])
    return pages.join(found, ["host", "path"])


def rejected_templates(pages: DataFrame) -> DataFrame:
    """(host, template) of the templates to reject, learned from ``pages`` (host, template, bad), ``bad`` null where unlabelled."""
    counts = pages.where("bad is not null").groupBy("host", "template").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("k"))
    # siblings differ in their last named segment only
    counts = counts.withColumn("branch", F.regexp_replace("template", r"/[^/*][^/]*((?:/\*)*)$", "/*$1"))
    pooled = counts.groupBy("host", "branch").agg(F.sum("n").alias("all_n"), F.sum("k").alias("all_k"))
    rate = (F.col("all_k") + 1) / (F.col("all_n") + 2)
    alike = F.abs(F.col("k") / F.col("n") - rate) <= ALIKE * F.sqrt(rate * (1 - rate) / F.col("n"))
    merged = counts.join(pooled, ["host", "branch"]).withColumn("node", F.when(alike, F.col("branch")).otherwise(F.concat(F.lit("only "), "template")))
    nodes = merged.groupBy("host", "node").agg(F.sum("n").alias("node_n"), F.sum("k").alias("node_k"))
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("k").alias("host_k"))
    overall = hosts.agg(F.coalesce(F.sum("host_k") / F.sum("host_n"), F.lit(0.0)).alias("overall"))
    host_rate = hosts.join(F.broadcast(overall)).select("host", ((F.col("host_k") + PRIOR * F.col("overall")) / (F.col("host_n") + PRIOR)).alias("host_rate"))
    smoothed = (F.col("node_k") + PRIOR * F.col("host_rate")) / (F.col("node_n") + PRIOR)
    bad = nodes.join(host_rate, "host").where(smoothed > WORST).select("host", "node")
    return merged.join(bad, ["host", "node"]).select("host", "template")


def judge_urls(pages: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = ()) -> DataFrame:
    """``pages`` with (host, path, rule, template, verdict).

    ``pages`` has ``url`` and ``bad``: whether a labelled page is bad, else null. The longest
    fitting rule decides; without one, ``verdict`` is ``block`` for a rejected template and ``allow``
    for others. A null url, or one without ``://``, has an empty host and path. Rows are
    kept as they are, repeated ones too; columns with one of the new names are replaced.
    """
    clean = pages.drop("host", "path", "rule", "template", "verdict")
    found = templates(clean.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}))
    gone = rejected_templates(found).withColumn("_rejected", F.lit(True))
    rule = rule_for(F.col("host"), F.col("path"), [*allow, *block])
    verdict = F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow").when(F.col("_rejected"), "block").otherwise("allow")
    return found.join(gone, ["host", "template"], "left").withColumn("rule", rule).withColumn("verdict", verdict).drop("_rejected")
