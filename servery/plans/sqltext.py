"""Pieces of DuckDB SQL shared by the reference queries of the jobs.

DuckDB divides decimals in floating point, so exact half-up rounding of a
ratio is written with integer arithmetic instead.
"""

from __future__ import annotations


def half_up_ratio(num: str, den: str, scale: int, num_scale: int = 0, precision: int = 18) -> str:
    """SQL for (num / 10^num_scale) / den rounded half away from zero to `scale` places.

    `num` must be an integer-valued expression (a decimal sum times
    10^num_scale); `den` a positive integer expression. NULL when `den` is 0
    or NULL.
    """
    big_den = f"(CAST({den} AS HUGEINT) * {10 ** num_scale})"
    n = f"CAST({num} AS HUGEINT)"
    q = f"((2 * abs({n}) * {10 ** scale} + {big_den}) // (2 * {big_den}))"
    return (
        f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * {q} AS DECIMAL(38,0)) / {10 ** scale} END)::DECIMAL({precision},{scale})"
    )


def mean_of_ratios_half_up(num: str, den: str, scale: int, num_scale: int = 0, precision: int = 18,
                           term_places: int = 16, sum_places: int = 8) -> str:
    """SQL aggregate: mean of (num / 10^num_scale) / den over rows with den > 0,
    rounded half up to `scale` places.

    Each ratio is rounded half up to `term_places` decimals in integer
    arithmetic and their sum to `sum_places`, which recovers the exact mean
    whenever it has at most `sum_places` decimals. `num` must be a
    non-negative integer-valued expression and `den` an integer expression.
    """
    shift = 10 ** (term_places - num_scale)
    term = (f"(CASE WHEN {den} > 0 THEN (2 * CAST({num} AS HUGEINT) * {shift} + {den}) "
            f"// (2 * CAST({den} AS HUGEINT)) END)")
    drop = 10 ** (term_places - sum_places)
    total = f"((sum({term}) + {drop // 2}) // {drop})"
    return half_up_ratio(total, f"count({term})", scale, num_scale=sum_places, precision=precision)
