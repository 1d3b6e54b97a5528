"""The catalog run as a whole."""

import os
import shutil

import pytest
from frames import data_dir

from stockroom.jobs.run import run_catalog
from stockroom.tables import RAW_TABLES


def test_missing_table_writes_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "raw")
    os.makedirs(src)
    for name in RAW_TABLES:
        if name != "song_packs":
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), src)
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(FileNotFoundError, match="song_packs"):
        run_catalog(spark, src, out)
    assert not os.path.exists(out)


def test_run_writes_sixteen_reports(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    counts = run_catalog(spark, data_dir("sf0.001"), out)
    assert len(counts) == 16
    assert sorted(os.listdir(os.path.join(out, "reports"))) == sorted(counts)
    assert counts["books_most_viewed"] == 35 and counts["books_rating_stats"] == 1
