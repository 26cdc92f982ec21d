"""Exact correlation of integer sequences by a number-theoretic transform.

All arithmetic is modulo a prime below 2**23, so that sums of up to 128 products
are whole numbers a double holds exactly.  Transforms of up to 128 numbers are then
one matrix product; longer ones are made of these.
"""

from __future__ import annotations

import numpy as np

#: 7 * 2**20 + 1, with primitive root 3: transforms of up to 2**20 numbers.
PRIME = 7340033
LONGEST = 1 << 20
_BASE = 64
#: Matrices made so far, by length and direction.
_PLANS: dict[tuple[int, bool], tuple[np.ndarray, ...]] = {}


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, from 0 to the prime itself: doubles may round a multiple up or down."""
    return x - np.floor(x * (1.0 / PRIME)) * PRIME


def _powers(size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """Powers ``row * column`` of a root of unity of order ``size``."""
    root = pow(3, (PRIME - 1) // size * (PRIME - 2 if inverse else 1), PRIME)
    one = np.empty(size)
    value = 1
    for i in range(size):
        one[i] = value
        value = value * root % PRIME
    return one[np.outer(np.arange(rows), np.arange(columns)) % size]


def _plan(size: int, inverse: bool) -> tuple[np.ndarray, ...]:
    """Matrices of a transform: one for short ones, else that of the first step, and its twiddle factors."""
    if (size, inverse) not in _PLANS:
        parts = size if size <= 2 * _BASE else min(_BASE, size // _BASE)
        steps = (_powers(parts, parts, parts, inverse), _powers(size, parts, size // parts, inverse))
        _PLANS[size, inverse] = steps[:1] if parts == size else steps
    return _PLANS[size, inverse]


def forward(x: np.ndarray) -> np.ndarray:
    """Transform each row; results stand in an order that :func:`backward` undoes."""
    rows, size = x.shape
    first, *twiddles = _plan(size, False)
    if not twiddles:
        return reduced(x @ first)
    parts = len(first)
    stepped = reduced(reduced(first @ x.reshape(rows, parts, -1)) * twiddles[0])
    return forward(stepped.reshape(rows * parts, -1)).reshape(rows, size)


def backward(x: np.ndarray) -> np.ndarray:
    """Undo :func:`forward`, but for a factor of the row length."""
    rows, size = x.shape
    first, *twiddles = _plan(size, True)
    if not twiddles:
        return reduced(x @ first)
    parts = len(first)
    stepped = backward(x.reshape(rows * parts, -1)).reshape(rows, parts, -1)
    return reduced(first @ reduced(stepped * twiddles[0])).reshape(rows, size)


def correlation(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row, the sums ``sum(block[i] * window[i + lag])`` modulo the prime, for each lag that keeps the block inside."""
    length, span = blocks.shape[1], windows.shape[1]
    size = max(2, 1 << (span - 1).bit_length())
    both = np.zeros((2, len(blocks), size))
    both[0, :, 0] = blocks[:, 0]
    both[0, :, size - length + 1 :] = blocks[:, :0:-1]
    both[1, :, :span] = windows
    left, right = forward(both.reshape(-1, size)).reshape(both.shape)
    sums = backward(reduced(left * right))[:, : span - length + 1]
    return reduced(sums * pow(size, -1, PRIME))
