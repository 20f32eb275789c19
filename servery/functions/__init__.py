"""Column expressions shared by the jobs.

Everything here builds a `Column` from built-in Spark functions, so it runs
inside whole-stage code generation on the executors; nothing calls Python per
row.
"""

from servery.functions.numeric import half_up, mean_half_up, ratio_half_up
from servery.functions.text import is_missing_text, name_equals, nonblank_tokens, split_tokens

__all__ = [
    "half_up",
    "is_missing_text",
    "mean_half_up",
    "name_equals",
    "nonblank_tokens",
    "ratio_half_up",
    "split_tokens",
]
