import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from servery.plans import models as M
from servery.plans.delivery.cleaning import clean_order_lines, typed_deliveries
from servery.plans.delivery.ratings import current_ratings, loadable_ratings
from servery.sources.tables import SCHEMAS, Tables
from tests.conftest import data_dir, duck_for


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, data_dir("sf0.01"))


def _log_loss(pairs):
    eps = 1e-12
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for p, y in pairs) / len(pairs)


def test_trial_churn_scores_exactly_the_current_trials(spark, tables):
    con = duck_for(data_dir("sf0.01"))
    want = {r[0] for r in con.execute("""
        SELECT customer_id FROM (SELECT DISTINCT * FROM subscriptions)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) = 1
        AND plan_id = 0""").fetchall()}
    got = M.trial_churn_model(tables.subscriptions).collect()
    assert {r.customer_id for r in got} == want
    assert all(0.0 < r.churn_probability < 1.0 for r in got)


def test_trial_churn_held_out_is_no_worse_than_the_base_rate(spark, tables):
    feats = M.trial_features(tables.subscriptions).where(F.col("label").isNotNull())
    train, test = feats.where(F.col("customer_id") % 5 != 0), feats.where(F.col("customer_id") % 5 == 0)
    fitted = M.trial_churn_pipeline().fit(train)
    from pyspark.ml.functions import vector_to_array
    scored = [(r.p, r.label) for r in fitted.transform(test)
              .select(vector_to_array("probability")[1].alias("p"), "label").collect()]
    base = train.agg(F.avg("label")).collect()[0][0]
    mean_p = sum(p for p, _ in scored) / len(scored)
    observed = sum(y for _, y in scored) / len(scored)
    assert abs(mean_p - observed) < 0.05
    assert _log_loss(scored) <= _log_loss([(base, y) for _, y in scored]) + 0.01


def test_rating_model_held_out_is_no_worse_than_the_mean(spark, tables):
    lines = clean_order_lines(tables.customer_orders)
    deliveries = typed_deliveries(tables.runner_orders)
    ratings = current_ratings(loadable_ratings(tables.runner_ratings))
    rows = M.rating_training_rows(lines, deliveries, ratings).where(F.col("label").isNotNull())
    train, test = rows.where(F.col("order_id") % 5 != 0), rows.where(F.col("order_id") % 5 == 0)
    fitted = M.rating_pipeline().fit(train)
    pred = [(r.prediction, r.label) for r in fitted.transform(test).select("prediction", "label").collect()]
    mean = train.agg(F.avg("label")).collect()[0][0]
    rmse = math.sqrt(sum((p - y) ** 2 for p, y in pred) / len(pred))
    base = math.sqrt(sum((mean - y) ** 2 for _, y in pred) / len(pred))
    assert rmse <= base * 1.01
    out = M.rating_model(lines, deliveries, ratings)
    assert out.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0
    assert out.count() == M.delivery_features(lines, deliveries).count()


def _brute_force_forecast(con, horizon=168):
    hourly = con.execute("SELECT date_trunc('hour', order_time) AS h, count(*) AS n FROM customer_orders GROUP BY 1").df()
    every = hourly.set_index("h").n.reindex(pd.date_range(hourly.h.min(), hourly.h.max(), freq="h"), fill_value=0)
    profile = every.groupby([every.index.dayofweek, every.index.hour]).mean()
    last = every.index[-1]
    return {(t := last + pd.Timedelta(hours=k)).to_pydatetime(): float(profile.get((t.dayofweek, t.hour), 0.0))
            for k in range(1, horizon + 1)}


def test_forecast_reads_the_whole_history(spark):
    start = dt.datetime(2021, 3, 1)
    hours = [(1, 1, 1, None, None, start + dt.timedelta(hours=h)) for h in range(14 * 24)]
    steady = M.order_volume_forecast(spark.createDataFrame(hours, SCHEMAS["customer_orders"])).collect()
    assert len(steady) == 168 and {r.forecast_pizzas for r in steady} == {1.0}
    old = [(2, 1, 1, None, None, start - dt.timedelta(days=350))] * 60
    more = M.order_volume_forecast(spark.createDataFrame(hours + old, SCHEMAS["customer_orders"])).collect()
    assert {r.forecast_pizzas for r in more} != {1.0}


def test_forecast_equals_brute_force_seasonal_average(spark, tables):
    con = duck_for(data_dir("sf0.01"))
    want = _brute_force_forecast(con)
    got = {r.hour_start: r.forecast_pizzas for r in M.order_volume_forecast(tables.customer_orders).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_forecast_beats_a_flat_mean_on_the_last_week(spark, tables):
    con = duck_for(data_dir("sf0.01"))
    last = con.execute("SELECT max(date_trunc('hour', order_time)) FROM customer_orders").fetchall()[0][0]
    cut = last - dt.timedelta(days=7) + dt.timedelta(hours=1)
    history = tables.customer_orders.where(F.col("order_time") < F.lit(cut))
    fc = {r.hour_start: r.forecast_pizzas for r in M.order_volume_forecast(history).collect()}
    actual = dict(con.execute(f"SELECT date_trunc('hour', order_time), count(*) FROM customer_orders "
                              f"WHERE order_time >= TIMESTAMP '{cut}' GROUP BY 1").fetchall())
    flat = sum(fc.values()) / len(fc)
    err = sum(abs(fc[h] - actual.get(h, 0)) for h in fc) / len(fc)
    flat_err = sum(abs(flat - actual.get(h, 0)) for h in fc) / len(fc)
    assert err < flat_err
