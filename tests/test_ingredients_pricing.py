import datetime as dt

import pytest

from servery.plans.delivery import ingredients as C
from servery.sources.tables import SCHEMAS


def _catalogue(spark):
    names = spark.createDataFrame([(1, "Meatlovers"), (2, "Meatlovers Deluxe")], SCHEMAS["pizza_names"])
    recipes = spark.createDataFrame([(1, "1, 2, 3, 2"), (2, "3")], SCHEMAS["pizza_recipes"])
    toppings = spark.createDataFrame([(1, "Bacon"), (2, "Cheese"), (3, "Basil")], SCHEMAS["pizza_toppings"])
    return names, recipes, toppings


def _lines(spark, rows):
    t = dt.datetime(2021, 1, 1, 12)
    return spark.createDataFrame([(1, 7, p, ex, ad, t) for p, ex, ad in rows], SCHEMAS["customer_orders"])


def test_conflicting_modifiers(spark):
    names, recipes, toppings = _catalogue(spark)
    # Cheese is both excluded and added, Basil is an extra on the recipe, 9 names no topping.
    lines = _lines(spark, [(1, "2", "2, 3, 9"), (1, "", ""), (1, "", "")])
    lists = sorted(r.ingredient_list for r in C.ingredient_lists(lines, names, recipes, toppings).collect())
    assert lists == ["Meatlovers: Bacon, 2xBasil", "Meatlovers: Bacon, Basil, Cheese",
                     "Meatlovers: Bacon, Basil, Cheese"]
    usage = {r.topping_name: r.times_used for r in C.ingredient_usage(lines, recipes, toppings).collect()}
    assert usage == {"Bacon": 3, "Cheese": 2 + 1 + 1, "Basil": 2 + 1 + 1}


def test_line_with_nothing_left_has_no_list(spark):
    names, recipes, toppings = _catalogue(spark)
    lines = _lines(spark, [(2, "3", "")])
    assert C.ingredient_lists(lines, names, recipes, toppings).count() == 0


def test_labels(spark):
    names, _, toppings = _catalogue(spark)
    lines = _lines(spark, [(1, "3, 1", ""), (2, "", "2,2"), (1, "1", "3"), (1, "", "")])
    got = sorted(r.order_item for r in C.order_item_labels(lines, names, toppings).collect())
    assert got == ["Meatlovers", "Meatlovers - Exclude Bacon - Extra Basil", "Meatlovers - Exclude Bacon, Basil",
                   "Meatlovers Deluxe - Extra Cheese, Cheese"]
