"""A buffered stream of byte blocks with unbounded lookahead and backtracking."""

import re
from bisect import bisect_right
from collections.abc import Iterable
from tempfile import SpooledTemporaryFile

_MEMORY_BYTES = 32 << 20


class Backlog:
    """Buffers blocks from the last `release` up to the highest offset requested.

    The buffer normally holds one or two blocks. As with Spark's external sort, a longer lookahead
    spills to an anonymous temporary file that is private to the task and deleted when it ends.
    """

    def __init__(self, blocks: Iterable[bytes]):
        self._source = filter(None, blocks)
        self._spool = SpooledTemporaryFile(_MEMORY_BYTES)
        self._bounds = [0]
        self._current = 0, b""

    def __enter__(self) -> "Backlog":
        return self

    def __exit__(self, *exc_info) -> None:
        self._spool.close()

    @property
    def end(self) -> int:
        """The end offset of the data read from the source so far."""
        return self._bounds[-1]

    def search(
        self, pattern: re.Pattern[bytes], offset: int, limit: float = float("inf")
    ) -> tuple[int, re.Match[bytes]] | None:
        """Return (stream offset, match) for the first match starting in [offset, limit), or None.

        Matches cannot span block boundaries.
        """
        while offset < limit and self._move_to(offset):
            start, block = self._current
            if match := pattern.search(block, offset - start):
                return (
                    (start + match.start(), match)
                    if start + match.start() < limit
                    else None
                )
            offset = start + len(block)
        return None

    def read(self, start: int, end: int) -> bytes:
        """Return the bytes in [start, end). The range must be buffered and not yet released."""
        block_start, block = self._current
        if block_start <= start and end <= block_start + len(block):
            return block[start - block_start : end - block_start]
        self._spool.seek(start - self._bounds[0])
        return self._spool.read(end - start)

    def release(self, offset: int) -> None:
        """Allow data before `offset` to be discarded. The caller must not request it again."""
        if len(self._bounds) > 2 and offset >= self._bounds[-2]:
            last_block = self.read(*self._bounds[-2:])
            self._bounds = self._bounds[-2:]
            self._spool.close()
            self._spool = SpooledTemporaryFile(_MEMORY_BYTES)
            self._spool.write(last_block)

    def _move_to(self, offset: int) -> bool:
        """Seek to the block containing `offset`. Return False if the stream ends before it."""
        start, block = self._current
        if start <= offset < start + len(block):
            return True
        while offset >= self.end:
            if (block := next(self._source, None)) is None:
                return False
            self._spool.seek(0, 2)
            self._bounds.append(self.end + self._spool.write(block))
        index = bisect_right(self._bounds, offset)
        self._current = self._bounds[index - 1], self.read(
            *self._bounds[index - 1 : index + 1]
        )
        return True
