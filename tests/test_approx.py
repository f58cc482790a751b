"""Approximate summaries stay within their error bounds of the exact values."""

from collections import defaultdict

from pyspark.sql import functions as F

from regiolens import jobs
from regiolens.plans import reports as P
from regiolens.plans.model import model_from_folder


def test_approx_quartiles_within_rank_error(spark, sf001):
    model = model_from_folder(spark, sf001)
    counts = defaultdict(list)
    for r in P._schools_per_department_outside_city(model).collect():
        counts[r.province].append(float(r.schools))
    approx = {r.province: r for r in P.approx_schools_distribution(model).collect()}
    assert set(approx) == set(counts)
    for province, values in counts.items():
        r = approx[province]
        n = len(values)
        assert r.departments == n
        assert r.q1 <= r.median <= r.q3
        for target, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert got in values
            at_or_below = sum(v <= got for v in values) / n
            below = sum(v < got for v in values) / n
            # The value's rank range must come within the allowed error of the target.
            assert below - (0.01 + 1 / n) <= target <= at_or_below + 0.01 + 1 / n


def test_approx_distinct_centres_within_error(spark, sf001):
    exact = {r.provider: r for r in jobs.contacts_by_provider(spark, sf001).collect()}
    approx = {r.provider: r for r in jobs.approx_contacts_by_provider(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for provider, e in exact.items():
        a = approx[provider]
        assert a.addresses == e.addresses
        allowed = 1 if e.centres < 20 else 0.05 * e.centres
        assert abs(a.centres - e.centres) <= allowed


def test_approx_distinct_on_many_values(spark):
    # Many distinct ids in one group, where the sketch is really approximate.
    df = spark.range(0, 200_000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    got = {r.g: r.n for r in df.groupBy("g").agg(F.approx_count_distinct("v", 0.01).alias("n")).collect()}
    for g, n in got.items():
        exact = len(range(g, 200_000, 3))
        assert abs(n - exact) <= 0.05 * exact
