"""Learned and forecast measures: post-trial churn risk, delivery ratings, hourly demand.

Features are built with DataFrame operations (windows per customer, groupings
per order and hour) and the models are Spark ML estimators, which fit with
distributed aggregations over the partitions; nothing is collected to the
driver except the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from servery.functions.timecalc import minute_boundaries
from servery.plans.delivery.cleaning import clean_order_lines, typed_deliveries
from servery.plans.delivery.ratings import current_ratings, loadable_ratings
from servery.plans.subscriptions import BASIC, CHURN, PRO_ANNUAL, PRO_MONTHLY, TRIAL, history, history_window
from servery.sources.sinks import checkpoint_root
from servery.sources.tables import Tables


def materialized(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder and read it from there.

    Estimators pass over their input several times; without this each pass
    would recompute the feature joins from the source tables. A reliable
    checkpoint also survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

# ---------------------------------------------------------------------------
# Post-trial churn

TRIAL_NUMERIC = ["prior_rows", "prior_churns", "prior_paid", "gap_days", "start_day"]


def trial_features(subs: DataFrame) -> DataFrame:
    """One row per trial row with what was known when it started, and its outcome.

    `label` is 1.0 when the customer's next row is a churn, 0.0 when it is
    another plan, and NULL while the trial is still the customer's latest row.
    """
    w = history_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    h = history(subs)
    feats = h.withColumns({
        "prior_rows": (F.row_number().over(w) - 1).cast("double"),
        "prior_churns": F.coalesce(F.sum((F.col("plan_id") == CHURN).cast("int")).over(before), F.lit(0))
        .cast("double"),
        "prior_paid": F.coalesce(
            F.max(F.col("plan_id").isin(BASIC, PRO_MONTHLY, PRO_ANNUAL).cast("int")).over(before), F.lit(0)
        ).cast("double"),
        "gap_days": F.coalesce(F.datediff("start_date", "prev_start_date"), F.lit(0)).cast("double"),
        "start_day": F.dayofmonth("start_date").cast("double"),
        "start_month": (F.month("start_date") - 1).cast("double"),
        "start_weekday": (F.dayofweek("start_date") - 1).cast("double"),
    })
    return feats.where(F.col("plan_id") == TRIAL).select(
        "customer_id", F.col("start_date").alias("trial_start"), *TRIAL_NUMERIC, "start_month", "start_weekday",
        F.when(F.col("next_plan_id").isNotNull(), (F.col("next_plan_id") == CHURN).cast("double")).alias("label"),
    )


def trial_churn_pipeline() -> Pipeline:
    onehot = OneHotEncoder(inputCols=["start_month", "start_weekday"], outputCols=["month_vec", "weekday_vec"])
    assemble = VectorAssembler(inputCols=[*TRIAL_NUMERIC, "month_vec", "weekday_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=30)
    return Pipeline(stages=[onehot, assemble, model])


def trial_churn_model(subs: DataFrame) -> DataFrame:
    """Churn probability of every customer whose latest row is a trial.

    Fitted on all finished trials (trials followed by another row).
    """
    feats = materialized(trial_features(subs))
    fitted = trial_churn_pipeline().fit(feats.where(F.col("label").isNotNull()))
    current = feats.where(F.col("label").isNull())
    return fitted.transform(current).select(
        "customer_id", "trial_start", vector_to_array("probability")[1].alias("churn_probability")
    )


# ---------------------------------------------------------------------------
# Delivery ratings

RATING_FEATURES = ["wait_mins", "duration_minutes", "distance", "pizzas", "changed_pizzas"]


def delivery_features(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per picked-up order with lines: wait, duration, distance, size and changes."""
    changed = (F.trim("exclusions") != "") | (F.trim("extras") != "")
    orders = lines.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).cast("double").alias("pizzas"),
        F.count_if(changed).cast("double").alias("changed_pizzas"),
    )
    picked = deliveries.where(F.col("pickup_time").isNotNull())
    return orders.join(picked, "order_id").select(
        "order_id", "runner_id",
        minute_boundaries(F.col("order_time"), F.col("pickup_time")).cast("double").alias("wait_mins"),
        F.col("duration_minutes").cast("double").alias("duration_minutes"),
        F.col("distance_km").cast("double").alias("distance"),
        "pizzas", "changed_pizzas",
    )


def rating_pipeline() -> Pipeline:
    impute = Imputer(inputCols=RATING_FEATURES, outputCols=[f"{c}_f" for c in RATING_FEATURES], strategy="median")
    assemble = VectorAssembler(inputCols=[f"{c}_f" for c in RATING_FEATURES], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1)
    return Pipeline(stages=[impute, assemble, model])


def rating_training_rows(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Delivery features with the order's current rating, where it is in 1..5."""
    valid = ratings.where(F.col("rating").between(1, 5)).select("order_id", F.col("rating").cast("double").alias("label"))
    return delivery_features(lines, deliveries).join(valid, "order_id", "left")


def rating_model(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predicted rating (1..5) of every picked-up order, beside its actual rating if any."""
    rows = materialized(rating_training_rows(lines, deliveries, ratings))
    fitted = rating_pipeline().fit(rows.where(F.col("label").isNotNull()))
    return fitted.transform(rows).select(
        "order_id", "runner_id", *RATING_FEATURES,
        F.col("label").cast("int").alias("rating"),
        F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"),
    )


# ---------------------------------------------------------------------------
# Hourly demand forecast


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per clock hour that has orders (hour_start, pizzas)."""
    return lines.groupBy(F.window("order_time", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("pizzas")
    )


def order_volume_forecast(lines: DataFrame, horizon_hours: int = 168) -> DataFrame:
    """Pizzas per hour for the `horizon_hours` after the last ordered hour.

    Seasonal average over the whole history: each future hour gets the mean
    count of the same hour of the week, over as many weeks as the data cover
    it. Hours without orders count as 0; so does an hour of the week that the
    data do not reach.
    """
    hourly = hourly_volume(lines)
    ends = hourly.agg(F.min("hour_start").alias("first_hour"), F.max("hour_start").alias("last_hour"))
    slot = F.expr("pmod(timestampdiff(HOUR, first_hour, hour_start), 168)")
    covered = F.expr("floor((timestampdiff(HOUR, first_hour, last_hour) - slot) / 168) + 1")
    profile = hourly.crossJoin(F.broadcast(ends)).groupBy(slot.alias("slot")).agg(F.sum("pizzas").alias("pizzas"))
    future = ends.select("*", F.explode(
        F.sequence(F.col("last_hour") + F.expr("INTERVAL 1 HOUR"),
                   F.col("last_hour") + F.expr(f"INTERVAL {horizon_hours} HOURS"),
                   F.expr("INTERVAL 1 HOUR"))).alias("hour_start")).withColumn("slot", slot)
    return future.join(F.broadcast(profile), "slot", "left").select(
        "hour_start", F.coalesce(F.col("pizzas") / covered, F.lit(0.0)).alias("forecast_pizzas"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def run_trial_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trial_churn_model(Tables(spark, tables_dir).subscriptions)


def run_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rating_model(clean_order_lines(t.customer_orders), typed_deliveries(t.runner_orders),
                        current_ratings(loadable_ratings(t.runner_ratings)))


def run_order_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_volume_forecast(Tables(spark, tables_dir).customer_orders)

