"""Versioned tables: the same state after any number of batches, replays and failures, from few files."""

import pytest

from hydrotel.streaming import versioned


def current(spark, path):
    schema = spark.createDataFrame([], "k long, v long, w string").schema
    rows = versioned.read_versions(spark, path, schema)
    return {r.k: (r.v, r.w) for r in versioned.latest(rows, ["k"]).collect()}, len(rows.inputFiles())


def test_condensed_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "BATCHES_TOGETHER", 4)
    path, want = str(tmp_path / "table"), {}
    def write(batch):
        rows = [(k, batch, f"{batch}-{k}") for k in range(batch % 3, 9, 3)]
        versioned.write_version(spark.createDataFrame(rows, "k long, v long, w string").coalesce(1), path, batch, ["k"])
        want.update({k: (v, w) for k, v, w in rows})

    for batch in range(14):
        if batch == 8:
            # The job dies after the condensed folder is written, before readers turn to it.
            before = dict(want)
            with monkeypatch.context() as m, pytest.raises(ZeroDivisionError):
                m.setattr(versioned, "_turn_to", lambda *_: 1 / 0)
                write(batch)
            assert (tmp_path / "table" / "2").exists()
            want.clear()
            want.update(before)
            assert current(spark, path)[0] == before
        write(batch)
        if batch % 5 == 0:
            write(batch)
        found, files = current(spark, path)
        assert found == want
        assert files <= 4 + 4, "reading grows with the number of batches"
