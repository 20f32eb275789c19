"""Relations that must hold between jobs, and independence from input partitioning."""

from pyspark.sql import functions as F

from servery.plans import loyalty, subscriptions
from servery.plans.delivery import metrics
from servery.plans.delivery.cleaning import clean_order_lines, typed_deliveries
from servery.sources.tables import Tables
from tests.conftest import data_dir, rows_of_spark


def _bag(df):
    return sorted(rows_of_spark(df), key=repr)


def test_results_do_not_depend_on_input_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    sales, subs = t.diner_sales, t.subscriptions
    for job in (lambda s: loyalty.first_member_purchase(s, t.menu, t.members),
                lambda s: loyalty.favourite_products(s, t.menu)):
        assert _bag(job(sales)) == _bag(job(sales.repartition(7, "product_id")))
    for job in (subscriptions.post_trial_plans, subscriptions.plan_transition_matrix):
        assert _bag(job(subs, t.plans)) == _bag(job(subs.repartition(5).sortWithinPartitions(F.rand(3)), t.plans))


def test_changed_and_unchanged_add_up_to_delivered(spark):
    t = Tables(spark, data_dir("odd"))
    lines, runs = clean_order_lines(t.customer_orders), typed_deliveries(t.runner_orders)
    split = metrics.changed_items(lines, runs).agg(F.sum("at_least_1_change") + F.sum("no_changes")).collect()[0][0]
    delivered = metrics.delivered_by_product(lines, t.pizza_names, runs).agg(F.sum("total_delivered")).collect()[0][0]
    assert split == delivered


def test_member_flags_agree_when_enrolments_are_unique(spark):
    t = Tables(spark, data_dir("sf0.01"))
    unique_members = t.members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    joined = loyalty.member_flag_joined(t.diner_sales, t.menu, unique_members)
    ranked = loyalty.member_purchase_rows(t.diner_sales, t.menu, unique_members).drop("ranking")
    assert _bag(joined) == _bag(ranked)
