"""Counts of equal numbers in long arrays, found by sorting them in place."""

from __future__ import annotations

import numpy as np


def joined(held: list[np.ndarray], kind: type) -> np.ndarray:
    """One array of all held ones, which are let go, so that sorting needs no third copy."""
    values = np.concatenate(held or [np.empty(0, dtype=kind)])
    held.clear()
    return values


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order with their counts; ``values`` is sorted in place."""
    values.sort()
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    return values[starts], np.diff(np.r_[starts, len(values)])
