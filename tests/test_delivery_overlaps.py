"""Overlaps of deliveries, estimated from stored set sketches."""

from datetime import datetime

from obralens import preset
from obralens.plans.deliveries import delivery_overlaps, update_sketches
from obralens.sources.layers import new_run_dir

FILES = "file_id long, feed string, file_name string, landed_at timestamp_ntz, body string"


def delivery(file_id, day, codes, feed="active"):
    """A made-up delivery of projects with the given codes."""
    return file_id, feed, f"{file_id}.csv", datetime(2025, 1, day), f"{preset.KEY},X\n" + "".join(f"{c},1\n" for c in codes)


def test_small_sets_are_exact_and_old_deliveries_stay_unread(spark):
    path = new_run_dir(spark, "sketches") + "/codes"
    first = [delivery(1, 5, ["a", "b", "b", ""]), delivery(2, 3, ["b", "c", "d"]), delivery(3, 1, ["a"], "closed"), delivery(4, 6, [])]
    known = update_sketches(spark.createDataFrame(first, FILES), path)
    # the stored sketches count, not what the old files say by now
    later = [delivery(1, 5, ["z"]), delivery(5, 7, ["b"]), delivery(6, 8, ["a", "b"])]
    got = {r.file_id: tuple(r)[3:] for r in delivery_overlaps(update_sketches(spark.createDataFrame(later, FILES), path, known)).collect()}
    assert got == {2: (None, 3, None, None), 1: (2, 2, 1, 2), 4: (1, 0, 0, 2), 5: (4, 1, 0, 0), 6: (5, 2, 1, 0), 3: (None, 1, None, None)}


def test_large_sets_are_close(spark):
    path = new_run_dir(spark, "sketches") + "/codes"
    files = spark.createDataFrame([delivery(1, 1, range(30_000)), delivery(2, 2, range(10_000, 40_000))], FILES)
    second = delivery_overlaps(update_sketches(files, path)).where("file_id = 2").first()
    assert abs(second.n_codigos / 30_000 - 1) < 0.08 and abs(second.n_comunes / 20_000 - 1) < 0.1 and abs(second.n_retirados / 10_000 - 1) < 0.15
