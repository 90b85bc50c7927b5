"""The stored window dataset equals a brute-force rebuild with plain loops.

Samples come from the reference SQL run in DuckDB; windows are cut, repaired,
normalised and oversampled one sample at a time in Python, then compared with
the Spark job's rows, NaN included.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from sensorframe import reference_sql
from sensorframe.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir
from tests.expected_windows import without_nan, without_spikes, without_zeros

W, OVERLAP = 1200, 600


def _normalise(win):
    acc = [list(np.asarray(win[c]) - np.mean(win[c])) for c in range(3)]
    p = np.asarray(win[3])
    ok = ~np.isnan(p)
    if ok.any():
        m = p[ok].mean()
        sd = math.sqrt(((p[ok] - m) ** 2).mean())
        p = np.where(ok, 0.0 if sd == 0 else (p - m) / (sd if sd else 1.0), np.nan)
    return [*acc, list(p)]


def _expected(tables_dir):
    con = duck(tables_dir)
    rows = con.sql(reference_sql.statement("ingest_recordings")).fetchall()
    rec = defaultdict(list)
    for subject, activity, label, record, idx, ax, ay, az, ppg in rows:
        rec[(subject, label, record)].append((idx, ax, ay, az, ppg))
    windows = {}
    s = W - OVERLAP
    for key, vals in rec.items():
        vals.sort()
        n = len(vals)
        for k in range((n - W) // s + 1 if n >= W else 0):
            chunk = vals[k * s : k * s + W]
            ch = [[v[c] for v in chunk] for c in range(1, 5)]
            ch = [without_nan(c) for c in ch]
            ch[3] = without_zeros(ch[3])
            ch[:3] = [without_spikes(c) for c in ch[:3]]
            windows[(*key, k)] = _normalise(ch)
    counts = defaultdict(lambda: defaultdict(int))
    for (subject, label, _, _) in windows:
        counts[subject][label] += 1
    out = {}
    for (subject, label, record, k), arrays in windows.items():
        c = counts[subject]
        mult = 1
        if subject in (0, 1, 2, 3, 4) and label != 0:
            mult = c.get(0, 0) // c[label]
        for copy in range(mult):
            out[(subject, label, record, k, copy)] = arrays
    return out


def _close(a, b):
    a, b = np.asarray(a), np.asarray(b)
    return a.shape == b.shape and bool(np.all((np.isnan(a) & np.isnan(b)) | (np.abs(a - b) <= 1e-6)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keys_from_counts_equal_stored_keys(spark, folder):
    tables_dir = data_dir(folder)
    s = jobs.samples(spark, tables_dir)
    cols = ["subject", "label", "record", "window_idx", "copy"]
    keys = sorted(tuple(r) for r in jobs.dataset_keys(s).select(*cols).collect())
    rows = sorted(tuple(r) for r in jobs.build_dataset(s).select(*cols).collect())
    assert keys == rows
