"""Physical plans: native expressions only, no nested-loop joins, filters and columns pushed to the scan."""

import pytest

from regiolens.plans import audits as A
from regiolens.plans import reports as P
from regiolens.plans.model import RegionalModel
from regiolens.sources.tables import Registers

BAD_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def model(spark, sf0001):
    return RegionalModel(Registers(spark, sf0001), materialize_shared=False)


@pytest.mark.parametrize(
    "build",
    [P.department_profile, P.levels_vs_population, P.large_centres, P.top_email_provider, P.schools_distribution,
     P.contacts_by_provider, A.register_delivery_summary, lambda m: m.school_levels, lambda m: m.clean_schools,
     lambda m: m.flat_census],
)
def test_no_python_or_nested_loop(model, build):
    text = plan_text(build(model))
    assert not [n for n in BAD_NODES if n in text]


def test_best_of_a_group_is_found_before_the_shuffle(model):
    assert "WindowGroupLimit" in plan_text(P.top_email_provider(model))


def test_modality_filter_and_columns_reach_the_scan(spark, model):
    df = model.school_tuples
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(comun,1)" in line for line in scan)
    read = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("domicilio" not in line and "sector" not in line for line in read)
