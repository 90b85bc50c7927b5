"""Matrix files written here in all the forms that writers use. All recordings are made up."""

from __future__ import annotations

import datetime as dt
import struct
import zlib

import numpy as np

from sensorframe.schemas import MATRIX_FILES
from sensorframe.sources import matrix_files as mat

T = dt.datetime(2026, 3, 1)
ROOT = "/data/wristlab/inbox"


def _element(kind, data, order="<", short=False):
    if short and len(data) <= 4:
        return struct.pack(f"{order}I", len(data) << 16 | kind) + data.ljust(4, b"\0")
    return struct.pack(f"{order}II", kind, len(data)) + data + b"\0" * (-len(data) % 8)


def _variable(name, values, order="<", number="f8", kind=6, flags=0, short=False):
    codes = {v: k for k, v in mat.NUMBERS.items()}
    body = _element(6, struct.pack(f"{order}II", kind | flags, 0), order)
    body += _element(5, np.array(values.shape, f"{order}i4").tobytes(), order)
    body += _element(1, name.encode(), order, short)
    body += _element(codes[number], values.astype(order + number).tobytes(order="F"), order, short)
    return _element(14, body, order)


def _file(*variables, order="<", packed=False):
    head = b"made up".ljust(124) + struct.pack(f"{order}H", 0x0100) + (b"IM" if order == "<" else b"MI")
    parts = [struct.pack(f"{order}II", 15, len(z := zlib.compress(v))) + z if packed else v for v in variables]
    return head + b"".join(parts)


def test_all_forms_decode_alike():
    values = np.arange(12.0).reshape(3, 4)
    for order in "<>":
        for number, kind in (("f8", 6), ("u1", 6), ("i2", 12), ("f4", 7)):
            for packed in (False, True):
                rate = _variable("fs", np.array([[50.0]]), order, "u1", short=True)
                content = _file(rate, _variable("ACC", values, order, number, kind), order=order, packed=packed)
                found = mat.variables(content)
                assert list(found) == ["fs", "ACC"] and found["fs"][0, 0] == 50
                assert np.array_equal(found["ACC"], values)
                for cut in (len(content) - 9, 200, 100, 0):
                    try:
                        mat.variables(content[:cut])
                    except mat.Damaged:
                        continue
                    raise AssertionError(f"a file cut off at {cut} was read")


def _upload(i, path, content, at=T):
    return (i, f"{ROOT}/{path}", at, len(content), content)


def test_samples_and_reasons(spark):
    acc, ppg = np.arange(20.0).reshape(5, 4), np.arange(10.0).reshape(5, 2)
    acc[2, 1] = np.nan
    good_acc, good_ppg = _file(_variable("ACC", acc), packed=True), _file(_variable("PPG", ppg, ">"), order=">")
    complex_file = _file(_variable("ACC", acc, flags=0x0800))
    uploads = [
        _upload(1, "S1/rest1_acc.mat", b"broken"), _upload(2, "S1/rest1_acc.mat", good_acc, T + dt.timedelta(1)), _upload(3, "S1/rest1_ppg.mat", good_ppg),
        _upload(4, "S1/rest2_acc.mat", good_acc), _upload(5, "S1/rest2_ppg.mat", _file(_variable("PPG", ppg[:4]))),
        _upload(6, "S2/step1_acc.mat", _file(_variable("acc", acc))), _upload(7, "S2/step1_ppg.mat", good_ppg),
        _upload(8, "S3/squat1_acc.mat", _file(_variable("ACC", ppg))), _upload(9, "S3/squat2_acc.mat", b""),
        _upload(10, "S3/squat3_acc.mat", complex_file), _upload(11, "S3/squat03_acc.mat", b""), _upload(12, "S1/rest1_acc (1).mat", good_acc),
        _upload(13, "S1/rest1_ACC.mat", good_acc), _upload(14, "S1/rest1_acc.mat\n", b""),
    ]
    samples, refused = mat.ingest_matrix_files(spark.createDataFrame(uploads, MATRIX_FILES), ROOT)
    assert {r.file_id: r.reason for r in refused.collect()} == {
        4: "length_mismatch", 5: "length_mismatch", 6: "no_matrix", 7: "no_partner", 8: "columns", 9: "unreadable", 10: "no_matrix",
    }
    rows = samples.orderBy("idx").collect()
    assert [(r.subject, r.activity, r.label, r.record, r.idx) for r in rows] == [(0, "rest", 0, 1, i) for i in range(5)]
    assert np.array_equal([[r.acc_x, r.acc_y, r.acc_z] for r in rows], acc[:, 1:], equal_nan=True)
    assert [r.ppg for r in rows] == ppg[:, 1].tolist()


def test_no_uploads(spark):
    samples, refused = mat.ingest_matrix_files(spark.createDataFrame([], MATRIX_FILES), ROOT)
    assert samples.count() == refused.count() == 0
