"""Text snippets for the reference SQL kept beside each job.

DuckDB divides decimals in floating point, so exact half-up rounding of a
ratio is written in integer arithmetic: scale both sides to integers, add
half the divisor and floor-divide, keeping the sign apart.
"""


def half_up(numerator: str, denominator: str, places: int = 4, scale: int = 0) -> str:
    """SQL for ``numerator / denominator`` rounded half-up to ``places``.

    ``scale`` is the number of decimal places of both operands (2 for money),
    used to turn them into integers first.  A zero divisor gives NULL.
    """
    n = f"CAST(({numerator}) * {10 ** scale} AS HUGEINT)"
    d = f"CAST(({denominator}) * {10 ** scale} AS HUGEINT)"
    unit = 10**places
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * {unit} * abs({n}) + abs({d})) // (2 * abs({d}))) / {unit}.0 AS DECIMAL(38,{places})) END"
    )
