"""Declared schemas of the input tables and readers that apply them.

Every table is read with an explicit schema, never inferred, so a file that
drifts from the declared types fails at the scan instead of deep inside a job.
Reading is lazy: Catalyst prunes the columns a job does not use and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # Loyalty scheme
    "diner_sales": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
    ]),
    "menu": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.IntegerType()),
    ]),
    "menu_prices": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]),
    "members": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("join_date", T.DateType()),
    ]),
    # Pizza delivery
    "customer_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]),
    "runner_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("duration", T.StringType()),
        T.StructField("cancellation", T.StringType()),
    ]),
    "runners": T.StructType([
        T.StructField("runner_id", T.LongType()),
        T.StructField("registration_date", T.DateType()),
    ]),
    "runner_ratings": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("comment", T.StringType()),
        T.StructField("rating_date", T.TimestampNTZType()),
    ]),
    "pizza_names": T.StructType([
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("pizza_name", T.StringType()),
    ]),
    "pizza_recipes": T.StructType([
        T.StructField("pizza_id", T.IntegerType()),
        T.StructField("toppings", T.StringType()),
    ]),
    "pizza_toppings": T.StructType([
        T.StructField("topping_id", T.IntegerType()),
        T.StructField("topping_name", T.StringType()),
    ]),
    # Video subscriptions
    "plans": T.StructType([
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("price", T.DecimalType(9, 2)),
    ]),
    "subscriptions": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
    ]),
}

# Tables whose row count does not grow with the data: a handful of menu,
# recipe and plan rows. Only these are ever broadcast.
FIXED_TABLES = frozenset({"menu", "menu_prices", "pizza_names", "pizza_recipes", "pizza_toppings", "plans"})


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from `<tables_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazily read input tables of one data folder, each at most once per object."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def diner_sales(self) -> DataFrame:
        return self.read("diner_sales")

    @cached_property
    def menu(self) -> DataFrame:
        return self.read("menu")

    @cached_property
    def menu_prices(self) -> DataFrame:
        return self.read("menu_prices")

    @cached_property
    def members(self) -> DataFrame:
        return self.read("members")

    @cached_property
    def customer_orders(self) -> DataFrame:
        return self.read("customer_orders")

    @cached_property
    def runner_orders(self) -> DataFrame:
        return self.read("runner_orders")

    @cached_property
    def runners(self) -> DataFrame:
        return self.read("runners")

    @cached_property
    def runner_ratings(self) -> DataFrame:
        return self.read("runner_ratings")

    @cached_property
    def pizza_names(self) -> DataFrame:
        return self.read("pizza_names")

    @cached_property
    def pizza_recipes(self) -> DataFrame:
        return self.read("pizza_recipes")

    @cached_property
    def pizza_toppings(self) -> DataFrame:
        return self.read("pizza_toppings")

    @cached_property
    def plans(self) -> DataFrame:
        return self.read("plans")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.read("subscriptions")
