"""A space-filling curve over the globe, for tables whose files should hold small areas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bits of a position along each axis: steps of about 2 cm.
BITS = 31
# How far the halves of a number move apart, and the bits that then hold it.
_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _spread(number: Column) -> Column:
    """Put an empty bit before each bit of a number."""
    for distance, mask in _SPREAD:
        number = number.bitwiseOR(F.shiftleft(number, distance)).bitwiseAND(F.lit(mask))
    return number


def curve_place(lon: Column, lat: Column) -> Column:
    """The place of a position on a Z-shaped curve, null without a position.

    Neighbours on the curve are neighbours on the map, so rows sorted by it fall
    into files of small, compact areas. Positions off the globe count as its edge.
    """

    def step(value: Column, reach: int) -> Column:
        share = (value + reach) / (2 * reach)
        return F.when(value.isNotNull(), F.greatest(F.least(F.floor(share * (1 << BITS)), F.lit((1 << BITS) - 1)), F.lit(0)).cast("long"))

    return _spread(step(lon, 180)).bitwiseOR(F.shiftleft(_spread(step(lat, 90)), 1))
