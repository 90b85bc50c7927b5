"""What the repairs should give for one window, stated as recurrences and closed forms in NumPy."""

from __future__ import annotations

from itertools import accumulate, groupby

import numpy as np


def without_nan(window):
    """A lone NaN is the mean of its neighbours around the ring; the last position copies its left one."""
    x = np.array(window, float)
    filled = (np.roll(x, 1) + np.roll(x, -1)) / 2
    filled[-1] = x[-2]
    return np.where(np.isnan(x), filled, x).tolist()


def without_zeros(window):
    """Inside a run of zeros values halve; the run's last value averages with its right neighbour."""
    x = np.array(window, float)
    out = x.copy()
    for zero, run in groupby(range(len(x)), key=lambda i: x[i] == 0):
        if zero:
            at = np.array(list(run))
            before = x[at[0] - 1]
            out[at] = np.ldexp(before, -np.arange(1, len(at) + 1))
            left = np.ldexp(before, 1 - len(at))
            out[at[-1]] = left if at[-1] == len(x) - 1 else (left + x[at[-1] + 1]) / 2
    return out.tolist()


def without_spikes(window, threshold=5000.0):
    """Each inner value follows from the repaired one before it and the raw one after it."""

    def follow(previous, pair):
        value, following = pair
        far = [abs(value - other) > threshold for other in (previous, following)]
        return (previous + following) / 2 if all(far) else value

    return [*accumulate(zip(window[1:-1], window[2:]), follow, initial=window[0]), window[-1]]
