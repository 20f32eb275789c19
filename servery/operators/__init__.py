"""Reusable DataFrame-to-DataFrame operators that the jobs are built from.

Each takes column names, so it applies to any table of the right shape.
"""

from servery.operators.cleaning import clean_columns, explode_list, with_row_id
from servery.operators.modifiers import (
    apply_modifiers,
    ingredient_quantities,
    recipe_ingredients,
    remaining_ingredients,
)
from servery.operators.ranking import nearest_events, single_best, top_by_group_extreme, top_per_group
from servery.operators.recurring import expand_recurring, monthly_dates

__all__ = [
    "apply_modifiers",
    "clean_columns",
    "expand_recurring",
    "explode_list",
    "ingredient_quantities",
    "monthly_dates",
    "nearest_events",
    "recipe_ingredients",
    "remaining_ingredients",
    "single_best",
    "top_by_group_extreme",
    "top_per_group",
    "with_row_id",
]
