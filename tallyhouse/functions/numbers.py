"""Column expressions for percentages, rounding and bucketing into bands."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_number, rint, translate, try_divide, when

from tallyhouse.functions.columns import ColumnOrName, to_column

# Lower bounds of the map's fixed bands, in percent. The first band covers values below the lowest bound.
SHARE_BANDS = (50, 60, 70)
ABSTENTION_BANDS = (15, 20, 25, 30)
INVALID_VOTE_BANDS = (2, 4, 6, 8)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage as an unrounded double, or null if the denominator is null or zero."""
    return try_divide(to_column(numerator) * 100.0, denominator)


def round_to_hundredths_int(value: ColumnOrName) -> Column:
    """Multiply `value` by 100 and round half to even, returning a long."""
    return rint(to_column(value) * 100).cast("long")


def round_two_decimals(value: ColumnOrName) -> Column:
    """Round a double to two decimals, half to even, based on its exact binary value.

    `round` and `bround` use the shortest decimal representation, so they round 2.675 up even though
    the double is slightly below it. Scaling by 100 is correct unless the product ends in exactly .5,
    so only those values fall back to the slower `format_number`.
    """
    scaled = to_column(value) * 100
    rounded = rint(scaled)
    formatted = translate(format_number(value, 2), ",", "").cast("double")
    return when(F.abs(scaled - rounded) == 0.5, formatted).otherwise(rounded / 100)


def band_lower_bound(rate: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Return the largest bound <= `rate`, 0 if there is none, or null if `rate` is null."""
    return _select_band(to_column(rate), bounds, [0, *bounds])


def band_label(rate: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Return the legend label for the band containing `rate`, or null if it is null. Lower bounds are inclusive."""
    range_labels = [f"{low}–{high}%" for low, high in pairwise(bounds)]
    return _select_band(
        to_column(rate), bounds, [f"< {bounds[0]}%", *range_labels, f"≥ {bounds[-1]}%"]
    )


def _select_band(
    rate: Column, bounds: Sequence[int], bands: Sequence[int | str]
) -> Column:
    band_expr = when(rate >= bounds[-1], bands[-1])
    for bound, band_below in zip(bounds, bands[:-1], strict=True):
        band_expr = band_expr.when(rate < bound, band_below)
    return band_expr
