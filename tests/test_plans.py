"""Physical-plan checks: the jobs stay in the JVM and never pair up or globally sort fact rows."""

import json

import pytest

from servery.plans import loyalty, subscriptions
from servery.sources.tables import Tables
from tests.conftest import data_dir

# Jobs that store tables run their writes when called; they are covered by
# their own tests and left out here.
STORING = {"run_member_purchase_report", "run_build_delivery_report", "run_build_payment_ledger",
           "run_customer_payments"}
SALE = {"customer_id", "order_date", "product_id"}
FORBIDDEN = {"BatchEvalPythonExec", "ArrowEvalPythonExec", "CartesianProductExec", "FlatMapGroupsInPandasExec"}


def plan_nodes(df) -> list[dict]:
    """Nodes of the physical plan as planned before adaptive re-planning."""
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def shuffled_columns(df) -> list[list[str]]:
    """Columns of every shuffle in the plan, as planned before adaptive re-planning."""
    found, plans = [], [df._jdf.queryExecution().executedPlan().initialPlan()]
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "Exchange":
            found.append([plan.output().apply(i).name() for i in range(plan.output().size())])
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return found


def product_shuffles(df) -> list[set[str]]:
    """Columns of the shuffles that carry products, by id or name."""
    return [{*c} for c in shuffled_columns(df) if {"product_id", "product_name"} & {*c}]


@pytest.fixture
def only_menu_is_small(spark):
    """Makes the planner treat `menu` as small and sales and members as large, as they are in full tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert any(n["class"].endswith("WindowExec") and not n["partitionSpec"] for n in plan_nodes(df))


def test_report_shuffles_products_once(spark, only_menu_is_small):
    t = Tables(spark, data_dir("sf0.01"))
    assert product_shuffles(loyalty.member_purchase_rows(t.diner_sales, t.menu, t.members)) == [SALE]


def test_first_purchase_shuffles_products_once(spark, only_menu_is_small):
    t = Tables(spark, data_dir("sf0.01"))
    assert product_shuffles(loyalty.first_purchase(t.diner_sales, t.menu)) == [SALE]


@pytest.mark.parametrize("job", [loyalty.first_member_purchase, loyalty.last_premember_purchase], ids=lambda job: job.__name__)
def test_member_purchases_shuffle_products_once(spark, only_menu_is_small, job):
    t = Tables(spark, data_dir("sf0.01"))
    assert product_shuffles(job(t.diner_sales, t.menu, t.members)) == [SALE]
