"""Stored tables and reports of two input folders do not disturb each other."""

import pytest

from servery.plans import loyalty
from servery.plans.delivery import cleaning, ratings, reports
from servery.sources.keyed_tables import KeyedTable
from servery.sources.tables import SCHEMAS
from tests.conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("job", [cleaning.run_stage_order_lines, cleaning.run_stage_deliveries, cleaning.run_stage_recipes,
                                 reports.run_build_delivery_report, loyalty.run_member_purchase_report], ids=lambda job: job.__name__)
def test_first_result_still_reads_right_after_a_second_input(spark, job):
    first = job(spark, data_dir("sf0.001"))
    before = sorted(map(repr, rows_of_spark(first)))
    other = job(spark, data_dir("odd"))
    assert sorted(map(repr, rows_of_spark(first))) == before
    assert other.count() > 0


def test_a_corrected_batch_of_ratings_takes_over(spark, scratch):
    schema = "order_id long, rating int, comment string, rating_date string"
    given = lambda *rows: spark.createDataFrame(rows, schema).selectExpr("order_id", "rating", "comment", "cast(rating_date as timestamp_ntz) rating_date")
    load = lambda batch, *rows: sorted((r.order_id, r.rating) for r in ratings.load_runner_ratings(
        given(*rows), f"{scratch}/corrected", batch, range_width=10).collect())
    assert load("a", (1, 5, "", "2021-01-02"), (25, 3, "", "2021-01-02")) == [(1, 5), (25, 3)]
    assert load("b", (1, 2, "", "2021-01-01"), (2, 4, "", "2021-01-01")) == [(1, 5), (2, 4), (25, 3)]
    # The later rating of order 1 and the only one of order 25 were mistakes.
    assert load("a", (3, 1, "", "2021-01-02")) == [(1, 2), (2, 4), (3, 1)]
    assert load("a", (1, 1, "x" * 500, "2021-01-02")) == [(1, 2), (2, 4)]


def test_many_ranges_are_merged_like_few(spark, scratch):
    table = lambda name, named: KeyedTable(f"{scratch}/{name}/table", f"{scratch}/{name}/log", SCHEMAS["runner_ratings"], "order_id",
                                           ratings.current_ratings, width=3, named_ranges=named)
    rows = lambda first, last, rating: spark.range(first, last).selectExpr(
        "id order_id", f"{rating} rating", "'' comment", f"timestamp_ntz '2021-01-0{rating}' rating_date")
    few, many = table("few-ranges", 100), table("many-ranges", 2)
    for one in (few, many):
        one.merge(rows(0, 30, 2), "a")
        one.merge(rows(10, 40, 3), "b")
        one.merge(rows(0, 5, 1), "c")
    want = [(i, 3 if i >= 10 else 2) for i in range(40)]
    assert [sorted((r.order_id, r.rating) for r in one.read(spark).collect()) for one in (few, many)] == [want, want]
    many.rebuild(spark)
    assert sorted((r.order_id, r.rating) for r in many.read(spark).collect()) == want
