"""Word positions that are kept in order while they grow, for work inside tasks."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import itemgetter

BLOCK = 1024
_first = itemgetter(0)


class SortedPositions:
    """Distinct positions in short blocks, so that adding one in the middle moves few others."""

    __slots__ = ("blocks", "size")

    def __init__(self, ordered: list[int]):
        self.blocks, self.size = [ordered], len(ordered)

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self.blocks)

    def add(self, position: int) -> None:
        """Put in a position that is not there yet."""
        number = self._block_of(position)
        block = self.blocks[number]
        insort(block, position)
        self.size += 1
        if len(block) > BLOCK:
            half = len(block) // 2
            self.blocks[number : number + 1] = block[:half], block[half:]

    def neighbours(self, others: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Each of ``others`` with the nearest position on either side, the lower one first."""
        for position in others:
            number = self._block_of(position)
            block = self.blocks[number]
            place = bisect_left(block, position)
            if place > 0:
                yield block[place - 1], position
            if place < len(block):
                yield position, block[place]
            elif number + 1 < len(self.blocks):
                yield position, self.blocks[number + 1][0]

    def _block_of(self, position: int) -> int:
        return bisect_left(self.blocks, position, 1, key=_first) - 1
