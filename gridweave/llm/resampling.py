"""Drawing the documents that look most like a target corpus.

Texts are counted by hashed features: runs of consecutive words, in a fixed number of buckets. A bucket's gain is
the logarithm of how much more common it is in the target than in the documents; a document's weight is the sum of
gains over its features. Adding random Gumbel noise to the weights and keeping the highest draws documents without
replacement, in proportion to their importance.

Segment deduplication: newlines separate words, so a text's features are those of its lines and those that
cross from one line into the next. Corpora repeat many lines. The features of each distinct line are computed once and
multiplied by how often the line occurs; a document gets the weights of its lines from there. Features that cross lines
are added for each document on its own.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweave.llm.common import ranked, stored

#: A word: what stands between ASCII characters other than digits and small letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A line is common if it makes up more than this share of all lines, so at most a thousand lines are.
COMMON = 0.001


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature.cast("binary")) % buckets).cast("int")


def line_features(words: Column, longest: int, buckets: int) -> Column:
    """The buckets of all runs of 1 to ``longest`` of a line's words, repeats included."""
    runs, all_runs = words, [words]
    for n in range(2, longest + 1):
        runs = F.filter(F.zip_with(runs, F.slice(words, n, 1 << 30), lambda run, word: F.concat(run, F.lit(" "), word)), F.isnotnull)
        all_runs.append(runs)
    return F.transform(F.concat(*all_runs), lambda run: _bucket(run, buckets))


def crossing_features(text: Column, longest: int, buckets: int) -> Column:
    """The buckets of all runs of 2 to ``longest`` words that begin in one line of a text and end in another."""
    def placed(line: Column, number: Column) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)),
                           lambda word: F.struct(number.alias("first"), number.alias("last"), word.alias("run")))

    def longer(run: Column, word: Column) -> Column:
        return F.struct(run["first"].alias("first"), word["last"].alias("last"), F.concat(run["run"], F.lit(" "), word["run"]).alias("run"))

    words = F.flatten(F.transform(F.split(lower_ascii(F.coalesce(text, F.lit(""))), "\n"), placed))
    runs, crossing = words, F.array().cast("array<int>")
    for n in range(2, longest + 1):
        runs = F.filter(F.zip_with(runs, F.slice(words, n, 1 << 30), longer), lambda run: run["run"].isNotNull())
        across = F.filter(runs, lambda run: run["first"] != run["last"])
        crossing = F.concat(crossing, F.transform(across, lambda run: _bucket(run["run"], buckets)))
    return crossing


def _hashes(line: Column) -> list[Column]:
    """A line's name in 128 bits, so that a corpus of any size has no two lines of one name."""
    return [F.xxhash64(line).alias("h1"), F.xxhash64(F.lit("line"), line).alias("h2")]


def _lines(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(h1, h2, times, n_words, features) of each distinct line that is not empty."""
    lines = texts.select(F.explode(F.split(lower_ascii(F.col("text")), "\n")).alias("line")).where("line <> ''")
    words = lines.groupBy("line").agg(F.count("*").alias("times")).select(
        *_hashes(F.col("line")), "times", F.regexp_extract_all("line", F.lit(WORD), F.lit(0)).alias("words"))
    return words.select("h1", "h2", "times", F.size("words").alias("n_words"), line_features(F.col("words"), longest, buckets).alias("features"))


def _totals(lines: DataFrame, texts: DataFrame, longest: int, buckets: int) -> list[int]:
    """How often each bucket occurs in all texts."""
    found = lines.select("times", F.explode("features").alias("bucket"))
    if longest > 1:
        across = texts.select(F.explode(crossing_features(F.col("text"), longest, buckets)).alias("bucket"))
        found = found.unionByName(across.select(F.lit(1).cast("long").alias("times"), "bucket"))
    totals = [0] * buckets
    for bucket, times in found.groupBy("bucket").agg(F.sum("times")).collect():
        totals[bucket] = times
    return totals


def gains(documents: list[int], target: list[int]) -> list[int]:
    """Each bucket's gain in thousandths: the logarithm of its smoothed share in the target over that in the documents."""
    n, s, t = len(documents), sum(documents), sum(target)
    return [math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(documents, target)]


def weigh(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document: how much more it looks like ``target`` than like ``docs``.

    ``weight`` is the sum of the gains of the document's features, in thousandths. Null texts and texts without
    words have no features and weight 0. Repeated rows come back each; rows that share an id but not the text are weighed
    apart. An empty target counts as one that has every bucket alike.
    """
    texts = docs.select("doc_id", "text")
    lines = stored(_lines(texts, longest, buckets), "lines")
    wanted = _totals(_lines(target, longest, buckets), target, longest, buckets)
    gain = F.from_json(F.lit(json.dumps(gains(_totals(lines, texts, longest, buckets), wanted))), "array<long>")

    def weight(features: Column) -> Column:
        return F.aggregate(features, F.lit(0).cast("long"), lambda sum_, bucket: sum_ + F.get(gain, bucket)).alias("weight")

    weighed = lines.select("h1", "h2", "times", "n_words", F.size("features").alias("n_features"), weight(F.col("features")))
    n_lines = lines.agg(F.sum("times")).first()[0] or 0
    common = weighed.where(F.col("times") > COMMON * n_lines).drop("times")
    rare = weighed.where(F.col("times") <= COMMON * n_lines).drop("times")

    document = ["doc_id", "t1", "t2"]
    keyed = texts.select("doc_id", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit("text"), "text").alias("t2"), "text")
    crossing = keyed.select(*document, crossing_features(F.col("text"), longest, buckets).alias("features"))
    own = crossing.select(*document, F.lit(1).alias("copies"), F.lit(0).alias("n_words"), F.size("features").alias("n_features"), weight(F.col("features")))
    held = keyed.select(*document, F.explode(F.split(lower_ascii(F.col("text")), "\n")).alias("line")).where("line <> ''")
    settled = held.select(*document, *_hashes(F.col("line"))).join(F.broadcast(common), ["h1", "h2"], "left")
    # Lines that have their weight already match nothing more; they are spread by their document.
    known = F.col("weight").isNotNull()
    met = settled.withColumn("h1", F.when(known, F.col("t1")).otherwise(F.col("h1"))).withColumn("h2", F.when(~known, F.col("h2")))
    columns = ["n_words", "n_features", "weight"]
    met = met.join(rare.select("h1", "h2", *[F.col(c).alias(f"rare_{c}") for c in columns]), ["h1", "h2"], "left")
    of_lines = met.select(*document, F.lit(0).alias("copies"), *[F.coalesce(c, f"rare_{c}").alias(c) for c in columns])
    sums = own.unionByName(of_lines).groupBy(document).agg(*[F.sum(c).alias(c) for c in ["copies", *columns]])
    # Rows that repeat a document were summed up together.
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select("doc_id", *[F.expr(f"{c} div copies").alias(c) for c in columns])


def draw(weighed: DataFrame, percent: int, seed: int, least_words: int = 20) -> DataFrame:
    """``weighed`` with each document's ``score`` and its ``rank`` among those drawn; null if it is not drawn.

    The score is the weight plus Gumbel noise in thousandths, made from the seed and the id alone. Of the documents
    with at least ``least_words`` words, ``percent`` in a hundred (rounded down) with the highest scores are drawn; ties go
    to the smaller id. A null id counts as an empty text.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    even = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even))))
    enough = F.col("n_words") >= least_words
    placed = ranked(scored, enough.desc(), F.desc("score"), F.asc("doc_id"))
    drawn = placed.where(enough).count() * percent // 100
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
