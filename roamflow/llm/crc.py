"""CRC-32 of parts of a text from the running CRCs of the whole.

The CRC register is linear over GF(2): the CRC of a text's end is that of the whole text, with
the CRC of its beginning, shifted past the end's bytes, cancelled out.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# The reversed CRC-32 polynomial, as zlib uses it.
POLYNOMIAL = 0xEDB88320


@cache
def _byte_table() -> np.ndarray:
    """What the register gains when each byte value leaves it."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


def _apply(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Map registers by a linear function given as one table for each of their four bytes."""
    return (tables[0][registers & 0xFF] ^ tables[1][registers >> 8 & 0xFF]
            ^ tables[2][registers >> 16 & 0xFF] ^ tables[3][registers >> 24])


@cache
def _shift_tables(power: int) -> np.ndarray:
    """Tables that shift a register past ``2**power`` zero bytes."""
    if power:
        half = _shift_tables(power - 1)
        return np.stack([_apply(half, table) for table in half])
    values = np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    return _byte_table()[values & 0xFF] ^ (values >> 8)


def shift(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Shift each register past its number of zero bytes."""
    registers = registers.astype(np.uint32)
    for power in range(int(lengths.max(initial=0)).bit_length()):
        moved = np.flatnonzero(lengths >> power & 1)
        registers[moved] = _apply(_shift_tables(power), registers[moved])
    return registers


def part_crcs(before: np.ndarray, through: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC of the ``lengths`` last bytes of texts with CRC ``through``.

    ``before`` is the CRC of each text without those bytes.
    """
    return through ^ shift(before, lengths)


def extend(crcs: np.ndarray, byte: int) -> np.ndarray:
    """CRC of each text with one more byte."""
    registers = ~crcs
    return ~(_byte_table()[(registers ^ np.uint32(byte)) & 0xFF] ^ (registers >> 8))
