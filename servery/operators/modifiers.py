"""Recipe expansion and per-line modifiers (excluded and extra ingredients).

Recipes and toppings are fixed menus of a few rows. They are folded into one
array of ingredients per pizza and joined to the order lines by pizza id, so
every line carries its recipe and all per-ingredient logic runs on arrays
inside the row: no per-ingredient shuffle, and the line table is never
exploded unless a caller needs ingredient rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servery.functions.text import split_tokens


def recipe_ingredients(recipes: DataFrame, toppings: DataFrame, distinct: bool = True) -> DataFrame:
    """Per pizza_id, the array of its recipe ingredients as structs
    (topping_name, topping_id as text), sorted by name, and `ingredient_ids`.

    Recipe tokens match a topping when they equal its id written in decimal;
    unmatched tokens are dropped. With `distinct`, an id listed twice counts
    once; otherwise repeats are kept.
    """
    tokens = recipes.select("pizza_id", F.explode(split_tokens(F.col("toppings"))).alias("token"))
    named = tokens.join(
        toppings.select(F.col("topping_id").cast("string").alias("token"), "topping_name"),
        "token",
    )
    collect = F.collect_set if distinct else F.collect_list
    per_pizza = named.groupBy("pizza_id").agg(
        F.array_sort(collect(F.struct("topping_name", F.col("token").alias("topping_id")))).alias("ingredients")
    )
    # The ids alone, so per-line tests can use array set functions, which run
    # in generated code, instead of a function applied per element.
    return per_pizza.withColumn("ingredient_ids", F.transform("ingredients", lambda i: i["topping_id"]))


def ingredient_quantities(ingredients: Column, exclusions: Column, extras: Column) -> Column:
    """Array of (topping_name, topping_id, quantity) for one line.

    Quantity is 2 when the ingredient is among the extra tokens, otherwise 0
    when among the exclusion tokens, otherwise 1. Extras outside the recipe
    are not counted.
    """
    return F.transform(
        ingredients,
        lambda i: F.struct(
            i["topping_name"].alias("topping_name"),
            i["topping_id"].alias("topping_id"),
            F.when(F.array_contains(extras, i["topping_id"]), F.lit(2))
            .when(F.array_contains(exclusions, i["topping_id"]), F.lit(0))
            .otherwise(F.lit(1))
            .alias("quantity"),
        ),
    )


def remaining_ingredients(ingredients: Column, exclusions: Column, extras: Column) -> Column:
    """Array of labels of the ingredients left on a line, in recipe (name) order.

    Excluded ingredients are dropped, even when also added; an ingredient
    among the extras is labelled `2x<name>`. Extras outside the recipe are
    ignored.
    """
    kept = F.filter(ingredients, lambda i: ~F.array_contains(exclusions, i["topping_id"]))
    return F.transform(
        kept,
        lambda i: F.when(
            F.array_contains(extras, i["topping_id"]), F.concat(F.lit("2x"), i["topping_name"])
        ).otherwise(i["topping_name"]),
    )


def apply_modifiers(
    lines: DataFrame,
    recipes: DataFrame,
    toppings: DataFrame,
    exclusions: str = "exclusions",
    extras: str = "extras",
) -> DataFrame:
    """Lines joined to their pizza's distinct recipe ingredients, with token arrays.

    Adds `exclusion_ids` and `extra_ids` (the trimmed tokens of the two
    lists) and `ingredients` (recipe structs with a `quantity`, see
    `ingredient_quantities`). Lines of pizzas without a matched recipe are
    dropped.
    """
    recipe = recipe_ingredients(recipes, toppings)
    withlists = lines.withColumns({
        "exclusion_ids": split_tokens(F.col(exclusions)),
        "extra_ids": split_tokens(F.col(extras)),
    })
    joined = withlists.join(recipe, "pizza_id")
    return joined.withColumn(
        "ingredients",
        ingredient_quantities(F.col("ingredients"), F.col("exclusion_ids"), F.col("extra_ids")),
    )
