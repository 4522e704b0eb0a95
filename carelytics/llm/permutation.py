"""Pseudorandom permutations worked out for each index alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGES = 24


def shuffled(index: Column, size: Column, draw: Callable[..., Column]) -> Column:
    """Place of ``index`` in a pseudorandom order of 0 to ``size`` - 1.

    ``draw`` turns columns into a pseudorandom long; another one gives another
    order.  Every exchange pairs each index with one other and swaps the two,
    or not, by what is drawn for the pair, so no two indexes ever meet (the
    "swap or not" shuffle).  ``size`` is at most 2**62.
    """
    def exchange(at: Column, number: Column) -> Column:
        partner = F.pmod(F.pmod(draw(number), size) - at, size)
        return F.when(draw(number, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)
    return F.aggregate(F.sequence(F.lit(0), F.lit(EXCHANGES - 1)), index, exchange)
