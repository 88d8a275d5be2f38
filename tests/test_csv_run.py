"""The layered run from three CSV files."""

import csv
import os
import random

import pytest
from obralens.sources.feeds import read_csv_feed
from obralens.sources.layers import new_run_dir


def write_file(path, header, rows, end="\r\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(header)
        writer.writerows(rows)
    return path


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_values_never_shift_other_columns(spark, end):
    # Made up: every character that has a meaning in CSV files, inside values.
    rows = [["1", 'a, "b"', "x\r\ny"], ["2", "  padded ", ""], ["3", "x\ny\rz", "#,"]]
    path = write_file(new_run_dir(spark, "csv") + "/one.csv", ["codigo unico", "Año obra", "nota"], rows, end)
    feed = read_csv_feed(spark, path)
    assert feed.columns == ["CODIGO_UNICO", "AÑO_OBRA", "NOTA", "src_line"]
    assert [tuple(r) for r in feed.collect()] == [("1", 'a, "b"', "x\r\ny", "1"), ("2", "  padded ", None, "2"), ("3", "x\ny\rz", "#,", "3")]
