"""Steps that reduce rows before they make more of them."""

from regiolens.operators.relational import flags_to_bridge


def test_flags_of_an_id_are_joined_before_they_become_rows(spark):
    rows = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (1, 1, 1), (2, None, 0), (None, 0, 1)], "id long, a int, b int")
    bridge = flags_to_bridge(rows, "id", ["a", "b"])
    assert sorted(map(tuple, bridge.collect()), key=repr) == [(1, 1), (1, 2), (None, 2)]
    # The plan's last step comes first in its text.
    plan = bridge._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
