"""The nightly refresh run twice over the same files."""

import pytest

from tillroll.plans import nightly


def test_a_night_without_new_files_changes_nothing(spark, sf_small, scratch, monkeypatch):
    run = lambda: sorted(map(tuple, nightly.nightly_warehouse_refresh(spark, sf_small, scratch).collect()))
    first = run()

    def fail(*_, **__):
        raise RuntimeError("stopped while the model was written")

    with monkeypatch.context() as patch:
        patch.setattr(nightly, "write_star", fail)
        with pytest.raises(RuntimeError):
            run()
    assert first and run() == first
    runs = spark.read.parquet(f"{scratch}/runs").orderBy("scheduled_time").collect()
    assert [r.state for r in runs] == ["SUCCEEDED", "FAILED", "SUCCEEDED"]
    assert "stopped" in runs[1].error_message
