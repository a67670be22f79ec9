"""Quality rules: plain limits, and outliers among texts of the same language and source.

A text's statistics are transformed into a vector of four numbers. For each language and
source the minimum-covariance-determinant estimate finds the centre and spread of the
tightest three quarters of the texts, which junk cannot shift. Texts too far from the centre,
by Mahalanobis distance, are rejected. Texts of a small source are judged by their language
over all sources, and those of a small language by all texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridweave.llm.common import chunks, map_texts, stored

_BLANKS, _SYMBOLS = " \t\n\r\v\f", "#*$%&|<>"

#: The vector: mean word length, and square roots of the shares of symbols, repeated lines and repeated words.
VECTOR = {
    "x0": "word_chars / n_words",
    "x1": "sqrt(n_symbols / word_chars)",
    "x2": "sqrt(n_dup_lines / n_words)",
    "x3": "sqrt(n_repeat_words / n_words)",
}
#: The least standard deviation of each number: smaller differences say nothing about quality. Those of repetition
#: are low enough that half the words repeated, or a repeated line in ten words, is too far where neither is usual.
LEAST_SPREAD = (0.3, 0.03, 0.05, 0.1)
#: Standard deviations that count like those of one text more in each group: the fewer texts show what is usual, the farther
#: another may be from them. Of thirty texts on they hardly matter.
UNCERTAIN = (2.0, 0.15, 0.2, 0.3)
#: Texts of a group that the estimate rests on, and what scales their covariance to that of all normal texts.
HALF, CONSISTENCY = 0.75, 1.49
#: The squared distance that one in a million normal texts exceeds.
FARTHEST = 33.4
#: Texts from which a group judges its own.
LEAST_TEXTS = 30
#: Rounds of re-estimation at most; each lowers the determinant or leaves it.
ROUNDS = 12
#: Parts that each group's texts are dealt into where they meet what is known of the group.
PARTS = 64
_PAIRS = list(itertools.combinations_with_replacement(range(len(VECTOR)), 2))


def statistics(text: str) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text.

    Lines with a word that equal an earlier one are duplicates. Repeated words are those in runs
    of three words that the text has twice or more, the first occurrence included.
    """
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    chars = len(text) - sum(map(text.count, _BLANKS))
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    repeated = 0
    if n > 3:
        number: dict[bytes, int] = {}
        at = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
        pairs = at[:-1] * len(number) + at[1:]
        if len(number) >= 1 << 21:  # else three numbers fit into 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        _, kind, times = np.unique(pairs[:-1] * len(number) + at[2:], return_inverse=True, return_counts=True)
        twice = times[kind] > 1
        covered = np.zeros(n, bool)
        for i in range(3):
            covered[i: n - 2 + i] |= twice
        repeated = int(covered.sum())
    return n, chars, sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated


def measured(docs: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """(doc_id, groups, statistics...) of every document.

    ``groups`` names its values of the ``by`` columns, then of all but the last one, and so on to none.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = np.array([statistics(text or "") for text in batch.column(2).to_pylist()], np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, np.ascontiguousarray(found.T))], ["doc_id", "groups", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    groups = [F.concat(F.lit(f"{n} "), F.to_json(F.struct(*by[:n])) if n else F.lit("")) for n in range(len(by), -1, -1)]
    return map_texts(docs.select("doc_id", F.array(*groups).alias("groups"), "text"), step, f"doc_id {kind}, groups array<string>, {', '.join(f'{n} long' for n in names)}")


def _met(rows: DataFrame, known: DataFrame, how: str = "inner", on: str = "group") -> DataFrame:
    """``rows`` (group, part, ...) with the one row that ``known`` has for their group; a large group spreads over tasks by its parts."""
    return rows.join(known.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), [on, "part"], how)


def judging_groups(rows: DataFrame) -> DataFrame:
    """(groups, group): the first of each ``groups`` that has ``LEAST_TEXTS`` of the ``rows``, else the last, which has all."""
    each = rows.groupBy("groups").agg(F.count("*").alias("n")).select("groups", "n", F.posexplode("groups").alias("level", "group"))
    large = each.groupBy("group").agg(F.sum("n").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).select("group", F.lit(True).alias("large"))
    fit = each.join(large, "group", "left").where(F.col("large") | (F.col("level") == F.size("groups") - 1))
    return fit.groupBy("groups").agg(F.min(F.struct("level", "group"))["group"].alias("group"))


def _distance() -> Column:
    """The squared Mahalanobis distance of x0.. from the centre m0.. under the precision p0_0.."""
    parts = [f"{1 if i == j else 2} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})" for i, j in _PAIRS]
    return F.expr(" + ".join(parts))


def _precisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each group's covariance (c0_0..) its inverse, after the least spread and the uncertainty of few texts are added."""
    for batch in batches:
        c = {pair: batch.column(batch.schema.get_field_index(f"c{pair[0]}_{pair[1]}")).to_numpy() for pair in _PAIRS}
        full = np.array([[c[min(i, j), max(i, j)] for j in range(len(VECTOR))] for i in range(len(VECTOR))]).transpose(2, 0, 1)
        texts = batch.column(batch.schema.get_field_index("texts")).to_numpy()
        full = full + np.diag(np.square(LEAST_SPREAD)) + np.diag(np.square(UNCERTAIN)) / texts[:, None, None]
        inverse = np.linalg.inv(full)
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in range(2 + len(VECTOR))] + [pa.array(inverse[:, i, j]) for i, j in _PAIRS] + [pa.array(np.linalg.slogdet(full)[1])],
            [*batch.schema.names[: 2 + len(VECTOR)], *(f"p{i}_{j}" for i, j in _PAIRS), "size"])


def _estimate(moments: DataFrame) -> DataFrame:
    """Groups' (group, texts, m0.., c0_0..) turned into centres and precisions, and stored."""
    schema = ", ".join(["group string, texts long", *(f"m{i} double" for i in range(len(VECTOR))), *(f"p{i}_{j} double" for i, j in _PAIRS), "size double"])
    names = ["group", "texts", *(f"m{i}" for i in range(len(VECTOR))), *(f"c{i}_{j}" for i, j in _PAIRS)]
    return stored(map_texts(moments.select(*names), _precisions, schema), "estimates")


def tightest(vectors: DataFrame) -> DataFrame:
    """The minimum-covariance-determinant estimate of each ``group`` of (group, part, x0, ..).

    Starts from medians and median deviations. Each round keeps the three quarters of a group
    that are nearest to its centre and takes their mean and covariance. All sums and quantiles
    are aggregates that tasks prepare on their own rows, so a group of any size is spread out.
    """
    middle = vectors.groupBy("group").agg(F.count("*").alias("texts"), *(F.percentile_approx(x, 0.5, 1000).alias(f"m{i}") for i, x in enumerate(VECTOR)))
    apart = _met(vectors, middle).groupBy("group").agg(
        *(F.pow(1.4826 * F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 1000), 2).alias(f"c{i}_{i}") for i, x in enumerate(VECTOR)))
    now = _estimate(middle.join(apart, "group").withColumns({f"c{i}_{j}": F.lit(0.0) for i, j in _PAIRS if i != j}))
    total = None
    for _ in range(ROUNDS):
        near = _met(vectors, now).withColumn("d", _distance())
        limit = near.groupBy("group").agg(F.percentile_approx("d", HALF, 10000).alias("limit"))
        kept = _met(near, limit).where("d <= limit")
        sums = kept.groupBy("group").agg(
            F.first("texts").alias("texts"), *(F.avg(x).alias(f"m{i}") for i, x in enumerate(VECTOR)),
            *((CONSISTENCY * F.covar_pop(f"x{i}", f"x{j}")).alias(f"c{i}_{j}") for i, j in _PAIRS))
        now = _estimate(sums)
        before, total = total, now.agg(F.sum("size")).first()[0]
        if before is not None and total is not None and abs(before - total) < 1e-3 or total is None:
            break
    return now


def judge(docs: DataFrame, by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """(doc_id, statistics..., base_failed, distance, kept) of every document.

    Texts under 50 words, or with over half their words repeated, fail at once and teach the
    estimates nothing; their distance is null. Null texts have no words. A null language or source
    is a group like any other. A table of any size is judged; a text that is the only one to pass the limits is kept.
    """
    rows = stored(measured(docs, by), "statistics").withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    usable = rows.where("not base_failed")
    judges = stored(judging_groups(usable), "judging-groups")
    vectors = usable.select(F.explode("groups").alias("group"), "part", *(F.expr(e).alias(x) for x, e in VECTOR.items()))
    vectors = stored(_met(vectors, judges.select("group").distinct()), "vectors")
    judged = _met(rows.withColumns({x: F.expr(f"if(base_failed, null, {e})") for x, e in VECTOR.items()}), judges, "left", "groups")
    far = _met(judged, tightest(vectors), "left").withColumn("distance", _distance())
    kept = F.expr(f"not base_failed and distance <= {FARTHEST}")
    return far.select(*rows.columns, "distance", F.coalesce(kept, F.lit(False)).alias("kept")).drop("groups", "part")
