"""Temperature mixing: sources flattened towards equal shares, drawn in block permutations.

A source's weight is its share of all words raised to an exponent between 0 (all
sources alike) and 1 (as they are).  The exponent is bisected to the value that meets
the target.  Each pass over a source visits its blocks in another random order, and
its last pass stops where the source's budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiolens.session import materialize

# Blocks of a source; its budget is met to within one of them.
BLOCKS = 4096
# Exponents tried in one pass over the sources: five halvings of the interval at once.
TRIALS = 32


def _uniform(*keys: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def fit_exponent(
    sources: DataFrame, min_entropy: float | None = None, max_repeats: float | None = None, budget: float | None = None
) -> tuple[float, float]:
    """Exponent that meets one target, and the number of passes over the largest source that goes with it.

    ``sources`` has ``words``, one row per source.  ``min_entropy`` is a share of the largest possible
    entropy of the weights: the exponent nearest to 1 that reaches it is taken.  ``max_repeats`` limits
    the passes over any source: the exponent nearest to 0 that keeps to it is taken, or 1 if none does.
    ``budget`` is the number of words to draw; by default the largest source is passed over once.
    """
    if (min_entropy is None) == (max_repeats is None):
        raise ValueError("set either min_entropy or max_repeats")
    sized = sources.filter("words > 0")
    count, total, least, most = sized.agg(F.count("*"), F.sum("words"), F.min("words"), F.max("words")).first()
    if not count:
        return 1.0, 1.0
    share = F.col("words") / F.lit(float(total))

    def measure(exponents: list[float]) -> list[tuple[bool, float]]:
        """For each exponent: whether its weights are flatter than the target, and passes over the largest source."""
        powers = [F.pow(share, F.lit(e)) for e in exponents]
        sums = sized.agg(*[F.struct(F.sum(p), F.sum(p * F.log(share))) for p in powers]).first()
        out = []
        for e, (norm, weighted) in zip(exponents, sums, strict=True):
            passes = budget / total * (most / total) ** (e - 1) / norm if budget else 1.0
            entropy = math.log(norm) - e * weighted / norm
            flatter = (
                entropy >= min_entropy * math.log(count) if max_repeats is None
                else passes * (least / most) ** (e - 1) > max_repeats
            )
            out.append((flatter, passes))
        return out

    low, high = 0.0, 1.0
    if not measure([low])[0][0]:
        high = low
    while high - low > 1e-6:
        trials = [low + (high - low) * k / TRIALS for k in range(TRIALS + 1)]
        flatter = sum(is_flatter for is_flatter, _ in measure(trials))
        if flatter > TRIALS:
            low = high
        else:
            low, high = trials[max(flatter, 1) - 1], trials[max(flatter, 1)]
    exponent = low if max_repeats is None else high
    return exponent, measure([exponent])[0][1]


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    min_entropy: float | None = None,
    max_repeats: float | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Draw documents so that sources meet their target weights.

    Returns the rows of ``docs``, each as often as it is drawn, with ``draw`` (0, 1, ... for the
    passes over its source) and ``position`` (0 to 1): reading in the order of ``position`` keeps
    all sources at their weights throughout.  Existing columns of these names are replaced.  For the
    targets see :func:`fit_exponent`; without a ``budget`` every document is drawn at least once.

    A null source is a source of its own.  A source without any words is drawn once.
    """
    docs = docs.drop("draw", "position")
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit("block")), F.lit(BLOCKS))
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0))
    blocks = materialize(
        docs.select(F.col(source_col).alias("source"), block.alias("block"), words.alias("words"))
        .groupBy("source", "block").agg(F.sum("words").alias("words")),
        "source_blocks",
    )
    sources = blocks.groupBy("source").agg(F.sum("words").alias("words"))
    exponent, passes = fit_exponent(sources, min_entropy, max_repeats, budget)
    most = sources.agg(F.max("words")).first()[0] or 1

    ratio = F.lit(passes) * F.pow(F.col("words") / F.lit(float(most)), F.lit(exponent - 1))
    planned = sources.withColumn("passes", F.when(F.col("words") > 0, ratio).otherwise(F.lit(1.0))).select(
        F.col("source").alias("planned_source"), "passes", F.floor("passes").alias("whole"),
        ((F.col("passes") - F.floor("passes")) * F.col("words")).alias("rest"),
    )
    # The last pass takes blocks in its own order until the rest of the budget is spent.
    order = _uniform("source", "block", "whole")
    spent = F.sum("words").over(Window.partitionBy("source").orderBy("order", "block"))
    last_pass = (
        blocks.join(planned.filter("rest >= 1"), F.col("source").eqNullSafe(F.col("planned_source")))
        .withColumn("order", order).withColumn("spent", spent)
        .filter(F.col("spent") - F.col("words") / 2 <= F.col("rest"))
        .groupBy("source").agg(F.max("order").alias("cut")).withColumnRenamed("source", "cut_source")
    )
    plan = materialize(
        planned.join(last_pass, F.col("planned_source").eqNullSafe(F.col("cut_source")), "left")
        .select("planned_source", F.col("passes").alias("__passes"), F.col("whole").alias("__whole"),
                F.coalesce("cut", F.lit(-1.0)).alias("__cut")),
        "source_plan",
    )
    drawn = docs.join(plan, F.col(source_col).eqNullSafe(F.col("planned_source"))).withColumn("__block", block)
    key = F.col(source_col), F.col("__block")
    draws = F.col("__whole") + F.when(_uniform(*key, F.col("__whole")) <= F.col("__cut"), 1).otherwise(0)
    # Blocks of the last pass, which ends at the cut, are spread over what is left of it.
    place = _uniform(*key, F.col("draw"))
    last = place / F.col("__cut") * (F.col("__passes") - F.col("__whole"))
    within = F.when(F.col("draw") < F.col("__whole"), place).otherwise(last)
    return (
        drawn.withColumn("__draws", draws).filter("__draws > 0")
        .withColumn("draw", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__draws") - 1)))
        .withColumn("position", (F.col("draw") + within) / F.col("__passes"))
        .select(*docs.columns, "draw", "position")
    )
