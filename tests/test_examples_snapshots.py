"""Example rows, and the files of stored versions."""

from __future__ import annotations

from pathlib import Path

from conftest import data_dir
from sensorframe.operators import dataset as ds
from sensorframe.plans import jobs
from sensorframe.sources import snapshots


def test_examples_are_the_first_rows_of_the_stored_order(spark, tmp_path):
    tables = data_dir("sf0.01")
    store = str(tmp_path / "store")
    version = snapshots.write_snapshot(
        jobs.dataset_rows(spark, tables).repartition(8), store, jobs.W, jobs.OVERLAP, jobs.DEFAULT_CLASSES
    )
    rows = snapshots.read_snapshot(spark, store, version)
    found = {tuple(r[k] for k in ds.ROW_KEY): r for r in rows.collect()}
    # Originals come before copies within a subject.
    order = sorted(found, key=lambda k: (k[0], k[4] > 0, k[1], k[4], k[2], k[3]))
    subjects = {r.subject for r in ds.training_splits(rows).where("split = 'train'").select("subject").collect()}
    first = [(i, k) for i, k in enumerate(order) if k[0] in subjects][:5]

    examples = jobs.take_examples(spark, tables, "train", 5).orderBy("rank").collect()
    assert len(examples) == 5
    assert [(r.row_pos, tuple(r[k] for k in ds.ROW_KEY)) for r in examples] == first
    assert [r["rank"] for r in examples] == [1, 2, 3, 4, 5]
    for r in examples:
        stored = found[tuple(r[k] for k in ds.ROW_KEY)]
        assert all(repr(r[c]) == repr(stored[c]) for c in ds.CHANNELS)

    # A small subject has one file, however many tasks its rows came from.
    folders = list(Path(store).rglob("subject=*"))
    assert folders and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
