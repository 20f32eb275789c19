import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import types as T

from servery.plans import loyalty as L
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("customer_spend", L.run_customer_spend, L.CUSTOMER_SPEND_SQL),
    ("visit_days", L.run_visit_days, L.VISIT_DAYS_SQL),
    ("first_purchase", L.run_first_purchase, L.FIRST_PURCHASE_SQL),
    ("top_product", L.run_top_product, L.TOP_PRODUCT_SQL),
    ("max_id_product_sales", L.run_max_id_product_sales, L.MAX_ID_PRODUCT_SALES_SQL),
    ("favourite_products", L.run_favourite_products, L.FAVOURITE_PRODUCTS_SQL),
    ("premember_spend", L.run_premember_spend, L.PREMEMBER_SPEND_SQL),
    ("loyalty_points", L.run_loyalty_points, L.LOYALTY_POINTS_SQL),
    ("promo_points", L.run_promo_points, L.PROMO_POINTS_SQL),
    ("member_flag_joined", L.run_member_flag_joined, L.MEMBER_FLAG_JOINED_SQL),
    ("customer_loyalty_summary", L.run_customer_loyalty_summary, L.CUSTOMER_LOYALTY_SUMMARY_SQL),
    ("customer_segments", L.run_customer_segments, L.CUSTOMER_SEGMENTS_SQL),
    ("loyalty_monthly_members", L.run_loyalty_monthly_members, L.LOYALTY_MONTHLY_MEMBERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, duck_odd, name, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), duck_odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_at_sf001(spark, duck_sf001, name, job, sql):
    assert_same_rows(job(spark, data_dir("sf0.01")), duck_sf001, sql)


SALES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
])
MENU = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.IntegerType()),
])
MEMBERS = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("join_date", T.DateType())])


def d(s):
    return dt.date.fromisoformat(s)


def test_ties_on_the_join_date(spark):
    menu = spark.createDataFrame([(1, "x", 10), (2, "y", 12)], MENU)
    sales = spark.createDataFrame([("A", d("2021-01-07"), 1), ("A", d("2021-01-07"), 1),
                                   ("A", d("2021-01-07"), 2)], SALES)
    members = spark.createDataFrame([("A", d("2021-01-07"))], MEMBERS)
    assert sorted(r[1] for r in L.first_purchase(sales, menu).collect()) == ["x", "y"]
    assert sorted(r[1] for r in L.first_member_purchase(sales, menu, members).collect()) == ["x", "x", "y"]
    assert L.last_premember_purchase(sales, menu, members).count() == 0
    assert sorted(r[1] for r in L.first_member_purchase(sales, menu, members, distinct=True).collect()) == ["x", "y"]


def test_promotion_week_has_eight_days(spark):
    menu = spark.createDataFrame([(1, "ramen", 10)], MENU)
    members = spark.createDataFrame([("A", d("2021-01-10"))], MEMBERS)
    sales = spark.createDataFrame([("A", d("2021-01-09"), 1), ("A", d("2021-01-17"), 1),
                                   ("A", d("2021-01-18"), 1)], SALES)
    assert L.promo_points(sales, menu, members).collect()[0][1] == 100 + 200 + 100
    only_window = spark.createDataFrame([("A", d("2021-01-17"), 1)], SALES)
    assert L.promo_points(only_window, menu, members).count() == 0


def test_bonus_name_ignores_case_and_trailing_spaces(spark):
    menu = spark.createDataFrame([(1, "Sushi ", 10), (2, "sushi roll", 10)], MENU)
    sales = spark.createDataFrame([("A", d("2021-01-01"), 1), ("A", d("2021-01-01"), 2)], SALES)
    assert L.loyalty_points(sales, menu).collect()[0][1] == 200 + 100


def test_member_rank_counts_days_not_rows(spark):
    menu = spark.createDataFrame([(1, "x", 10)], MENU)
    members = spark.createDataFrame([("A", d("2021-01-02")), ("A", d("2021-03-01"))], MEMBERS)
    sales = spark.createDataFrame([("A", d("2021-01-01"), 1), ("A", d("2021-01-02"), 1),
                                   ("A", d("2021-01-02"), 1), ("A", d("2021-01-05"), 1)], SALES)
    rows = sorted((r.order_date.isoformat(), r.member, r.ranking)
                  for r in L.member_purchase_rows(sales, menu, members).collect())
    assert rows == [("2021-01-01", "N", None), ("2021-01-02", "Y", 1), ("2021-01-02", "Y", 1),
                    ("2021-01-05", "Y", 2)]


def test_report_keeps_repeated_sales_and_sales_without_customer_or_day(spark):
    menu = spark.createDataFrame([(1, "x", 10), (2, "y", None)], MENU)
    members = spark.createDataFrame([("A", d("2021-01-02")), ("B", None), (None, d("2021-01-01"))], MEMBERS)
    day = d("2021-01-03")
    sales = spark.createDataFrame([("A", d("2021-01-02"), 9), ("A", day, 1), ("A", day, 1), ("A", day, 2), ("A", None, 1),
                                   ("B", day, 1), (None, day, 1), (None, day, 1), (None, None, 2), ("A", day, None)], SALES)
    got = Counter(tuple(r) for r in L.member_purchase_rows(sales, menu, members).collect())
    assert got == {("A", day, "x", 10, "Y", 1): 2, ("A", day, "y", None, "Y", 1): 1, ("A", None, "x", 10, "N", None): 1,
                   ("B", day, "x", 10, "N", None): 1, (None, day, "x", 10, "N", None): 2, (None, None, "y", None, "N", None): 1}


def test_first_purchase_skips_sales_without_customer_day_or_menu_item(spark):
    menu = spark.createDataFrame([(1, "x", 10), (2, "x", 12), (3, None, 5)], MENU)
    day = d("2021-01-03")
    sales = spark.createDataFrame([("A", d("2021-01-01"), 9), ("A", d("2021-01-02"), None), ("A", None, 1), ("A", day, 1), ("A", day, 1),
                                   ("A", day, 2), ("A", day, 3), ("A", d("2021-01-04"), 1), ("B", None, 1), (None, day, 1)], SALES)
    assert Counter(tuple(r) for r in L.first_purchase(sales, menu).collect()) == {("A", "x", day): 1, ("A", None, day): 1}


def test_member_purchases_skip_sales_without_customer_day_or_menu_item(spark):
    menu = spark.createDataFrame([(1, "x", 10), (2, "x", 12), (3, None, 5)], MENU)
    members = spark.createDataFrame([("A", d("2021-01-03")), ("A", d("2021-02-01")), ("B", None), (None, d("2021-01-03"))], MEMBERS)
    before, joined, after = d("2021-01-01"), d("2021-01-03"), d("2021-01-05")
    sales = spark.createDataFrame(
        [("A", d("2021-01-02"), 9), ("A", d("2021-01-04"), None), ("A", None, 1), ("B", after, 1), ("C", after, 1), (None, after, 1)]
        + [("A", day, item) for day in (before, after) for item in (1, 1, 2, 3)] + [("A", d("2021-01-06"), 1)], SALES)
    first = Counter(tuple(r) for r in L.first_member_purchase(sales, menu, members).collect())
    assert first == {("A", "x", joined, after): 3, ("A", None, joined, after): 1}
    last = Counter(tuple(r) for r in L.last_premember_purchase(sales, menu, members).collect())
    assert last == {("A", "x", before, joined): 3, ("A", None, before, joined): 1}


def test_scores_of_few_and_of_no_customers(spark):
    day = dt.date(2021, 1, 1)
    menu = spark.createDataFrame([(1, "ramen", 12)], "product_id long, product_name string, price int")
    sales = spark.createDataFrame([("A", day, 1), ("B", day, 1), ("B", day, 1), ("C", day, 9)], SALES)
    got = {r.customer_id: tuple(r)[4:] for r in L.customer_segments(sales, menu).collect()}
    assert got == {"A": (1, 1, 1), "B": (1, 1, 3)}  # one of two customers spent less than B
    assert L.customer_segments(sales.limit(0), menu).count() == 0
