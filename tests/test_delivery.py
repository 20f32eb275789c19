import datetime as dt

import pytest
from pyspark.sql import functions as F
from servery.plans.delivery import cleaning as K
from servery.sources.tables import SCHEMAS
from tests.conftest import data_dir


def test_sentinels_become_blank(spark):
    rows = [(1, 1, 1, v, "1, 2", dt.datetime(2021, 1, 1)) for v in (None, "null", "NULL", "", "null ")]
    rows.append((1, 1, 1, "1, 2", None, dt.datetime(2021, 1, 1)))
    df = spark.createDataFrame(rows, SCHEMAS["customer_orders"])
    got = [(r.exclusions, r.extras) for r in K.clean_order_lines(df).collect()]
    assert got == [("", "1, 2")] * 5 + [("1, 2", "")]


def test_units_and_quarantine(spark):
    rows = [
        (1, 1, "2021-01-01 10:00:00", "8.5 km", "25mins", None),
        (2, 1, "2021-01-01 10:00:00", "12KM", "125 min", "null"),
        (3, 1, "2021-01-01T10:00:00", "3", "10", ""),
        (4, 1, "2021-01-01 10:00:00", "3", "9mins", None),
        (5, 1, "null", "NULL", None, "Customer Cancellation"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["runner_orders"])
    typed = {r.order_id: r for r in K.typed_deliveries(df).collect()}
    assert sorted(typed) == [1, 2, 5]
    assert str(typed[1].distance_km) == "8.50" and typed[1].duration_minutes == 25
    assert str(typed[2].distance_km) == "12.00" and typed[2].duration_minutes == 12
    assert typed[2].cancellation == "" and typed[5].cancellation == "Customer Cancellation"
    assert typed[5].pickup_time is None and typed[5].distance_km is None
    held = {r.order_id: r.quarantine_reason for r in K.quarantined_deliveries(df).collect()}
    assert sorted(held) == [3, 4]
    assert "pickup_time" in held[3] and "duration" in held[4]
    digits = {r.order_id: r.duration_minutes for r in K.typed_deliveries(df, duration_rule="digits").collect()}
    assert digits[1] == 25 and digits[2] == 125 and digits[4] == 9 and digits[5] is None


def test_record_ids_are_dense_and_repeatable(spark):
    lines = K.clean_order_lines(spark.read.schema(SCHEMAS["customer_orders"])
                                .parquet(data_dir("odd") + "/customer_orders.parquet"))
    a = K.number_order_lines(lines)
    b = K.number_order_lines(lines.repartition(5))
    n = lines.count()
    ids = a.agg(F.min("record_id"), F.max("record_id"), F.count_distinct("record_id")).collect()[0]
    assert tuple(ids) == (1, n, n)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
