"""Ranges of ids that are looked up by an id inside them.

A range is filed under the one or two cells of the smallest size, a power of two,
that cover it.  However wide a range is, it has two entries at most, and an id is
looked up once per size in use.  Cells may reach beyond their range, so whoever
looks up still compares the id with the range itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_size(low: Column, high: Column) -> Column:
    """Size of the cells that cover a range, as a number of bits."""
    return F.when(high > low, F.length(F.bin(high - low))).otherwise(0)


def cell(id_: Column, size: Column) -> Column:
    """The cell of ``size`` bits that holds an id."""
    return F.call_function("shiftright", id_.cast("bigint"), size)


class IdRange:
    """A range of ids that only grows."""

    __slots__ = ("cells", "high", "low")

    def __init__(self, low: int, high: int):
        self.low, self.high, self.cells = low, high, set()


class RangeIndex:
    """Ranges to be found by an id that lies at most ``band`` outside them."""

    def __init__(self, band: int):
        self.band = band
        self.cells: dict[tuple[int, int], list[IdRange]] = defaultdict(list)
        self.sizes: set[int] = set()

    def add(self, item: IdRange) -> None:
        """File a range, or file it again after it grew."""
        low, high = item.low - self.band, item.high + self.band
        size = (high - low).bit_length()
        self.sizes.add(size)
        for where in {(size, low >> size), (size, high >> size)} - item.cells:
            item.cells.add(where)
            self.cells[where].append(item)

    def near(self, id_: int) -> Iterator[IdRange]:
        """The ranges near an id; one that grew may come more than once."""
        for size in self.sizes:
            for item in self.cells.get((size, id_ >> size), ()):
                if item.low - self.band <= id_ <= item.high + self.band:
                    yield item

    def widen(self, item: IdRange, id_: int) -> None:
        """Let a range reach ``id_``."""
        if not item.low <= id_ <= item.high:
            item.low, item.high = min(item.low, id_), max(item.high, id_)
            self.add(item)
