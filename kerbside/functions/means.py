"""Mergeable mean aggregates that round like decimal arithmetic.

Depending on row order, a floating-point average of 12.10 and 13.55 may fall just below 12.825 and
round down. A *mean state* avoids this without the cost of decimal sums by splitting each value
into whole hundredths and a remainder in billionths. Both are whole numbers, so their sums are
exact and order-independent up to 2**53; beyond that they lose precision but never overflow.
Partial states can be merged, which enables incremental refreshes.
"""


def mean_state(value: str, weight: str = "1") -> str:
    """Aggregate non-null values into a mean state, counting each value ``weight`` times."""
    hundredths = f"rint({value} * 100D)"
    remainder = f"nanvl(rint(({value} - {hundredths} / 100D) * 1E9), 0D)"
    return _sum_mean_state(
        f"{hundredths} * {weight}",
        f"{remainder} * {weight}",
        f"if({value} IS NULL, 0, {weight})",
    )


def merge_mean_states(states: str) -> str:
    """Aggregate a column of partial mean states into a single state."""
    return _sum_mean_state(f"{states}.hundredths", f"{states}.rest", f"{states}.n")


def _sum_mean_state(hundredths: str, remainder: str, count: str) -> str:
    return f"struct(sum({hundredths}) AS hundredths, sum({remainder}) AS rest, sum({count}) AS n)"


def rounded_mean(state: str) -> str:
    """Return a state's mean rounded half away from zero to two decimals, or null if it is empty."""
    hundredths, remainder, count = (
        f"{state}.{field}" for field in ("hundredths", "rest", "n")
    )
    total = f"try_cast({hundredths} AS decimal(22)) + try_cast({remainder} AS decimal(22)) * 0.0000001"
    exact_mean = f"CAST(round(try_divide({total}, {count})) AS double)"
    return f"coalesce({exact_mean}, try_divide({hundredths}, {count})) / 100D"


def round_half_up(value: str, decimals: int) -> str:
    """Round a computed double, first removing floating-point error that could mask an exact tie."""
    return f"round(round({value}, 11), {decimals})"
