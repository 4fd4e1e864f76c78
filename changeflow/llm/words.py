"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers with numpy.

No Python object is made per word, so a task handles tens of megabytes of text per second.
A table of 256 entries says what each UTF-8 byte counts as: 0 separates words, any other
value stands for the byte itself (which is how letter case is folded).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = (2 << 20) - 1
WHITE_SPACE = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def byte_table(separators: bytes = WHITE_SPACE, lower: bool = True) -> np.ndarray:
    """What every byte counts as; A-Z as a-z if ``lower``. Zero bytes count as 255, which UTF-8 never uses."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of ASCII letters, digits and any character beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words of a block of texts: ``hashes[i]`` is word i of the block, in text ``owner[i]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.bincount(self.owner, minlength=len(self.offsets) - 1)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each text begins; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = column.buffers()[2] if len(column) else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``size`` bytes of text (more only if one text is longer)."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverse_powers", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)
    return _powers, _inverse_powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(29))
    return h * np.uint64(0xA0761D6478BD642F) ^ (h >> np.uint64(31))


def hash_spans(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, from prefix sums of a polynomial over the whole block."""
    powers, inverse = _power_tables(len(folded) + 1)
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * powers[:len(folded)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words_of(column: pa.Array, table: np.ndarray = ALPHANUMERIC) -> Words:
    """Every word of every text of the column, in order; a word never spans two texts."""
    data, offsets = text_buffers(column)
    folded = table[data]
    inside = np.concatenate(([False], folded != 0, [False]))
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    inner = offsets[1:-1]
    joined = inner[inside[inner] & inside[inner + 1]]
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    owner = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, offsets, starts, ends, owner, hash_spans(folded, starts, ends))


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; shorter by k - 1 than the words."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + hashes[i:n + i]
    return mixed(out)


class Slots:
    """Numbers 0, 1, 2, ... for the distinct hashes seen so far, in order of appearance."""

    def __init__(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.slots = np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def take(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slots of sorted distinct hashes, and which of them are new."""
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        seen = at < len(self.keys)
        new[seen] = self.keys[at[seen]] != distinct[seen]
        out = np.empty(len(distinct), np.int64)
        out[~new] = self.slots[at[~new]]
        out[new] = len(self.keys) + np.arange(new.sum())
        self.slots = np.insert(self.slots, at[new], out[new])
        self.keys = np.insert(self.keys, at[new], distinct[new])
        return out, new
