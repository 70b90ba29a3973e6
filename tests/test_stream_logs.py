"""Streams cut into many batches: the same results, from only the batches that share a key."""

from __future__ import annotations

import pytest

from foldwise.streaming import jobs, logs
from tests.oracle import assert_same


@pytest.fixture
def file_by_file(monkeypatch):
    """Every file is a batch of its own; gives the numbers of the batches read to work out each state."""
    whole, read = jobs._stream, []
    monkeypatch.setattr(jobs, "_stream", lambda spark, data_dir, name: whole(spark, data_dir, name, batch_bytes=1))
    every = logs.read_log

    def noted(spark, log, schema, batches=None):
        if batches is not None:
            read.append(sorted(batches))
        return every(spark, log, schema, batches)

    monkeypatch.setattr(logs, "read_log", noted)
    return read


# made-up events and bars; the first essay is long enough for several stretches
EVENTS = """SELECT concat('essay', e) AS id, i * 7 AS event_id, i * 900 + pmod(i * i, 13) * 400 AS down_time,
                   i * 900 + pmod(i, 5) * 300 AS up_time, i div 6 AS word_count
            FROM (SELECT explode(sequence(0, 9)) AS e), (SELECT id AS i FROM range(2000)) WHERE i < 2000 div (e * e + 1)"""
BARS = """SELECT 60 * t AS timestamp, a AS asset_id, t + 0.5D AS open, t + 2.0D * a AS high, t - 1.0D * a AS low,
                 t + 0.25D AS close, 1.0D * pmod(t, 9) AS volume
          FROM (SELECT explode(sequence(1, 3)) AS a), (SELECT id AS t FROM range(200)) WHERE pmod(t, 11) > a"""


@pytest.mark.parametrize("name,table,rows,sql,keys", [
    ("keystroke_stream_progress", "keystrokes", EVENTS, jobs.KEYSTROKE_STREAM_PROGRESS_SQL, ["id"]),
    ("bar_stream_candles", "bars", BARS, jobs.BAR_STREAM_CANDLES_SQL, ["asset_id", "window_start"]),
])
def test_late_and_repeated_rows_in_later_batches(spark, tmp_path, file_by_file, name, table, rows, sql, keys):
    whole = spark.sql(rows)
    (tmp_path / "whole").mkdir()
    whole.toPandas().to_parquet(tmp_path / "whole" / f"{table}.parquet")
    for part in range(3):  # the parts cut through essays and candles, and each repeats rows of the others
        cut = whole.where(f"pmod(xxhash64(*), 3) = {part} or pmod(xxhash64(*), 10) = 0")
        cut.coalesce(1).write.mode("append").parquet(f"{tmp_path}/parts/{table}.parquet")
    assert_same(getattr(jobs, name)(spark, f"{tmp_path}/parts"), sql, f"{tmp_path}/whole", keys=keys)
    assert [0, 1, 2] in file_by_file


def test_batches_of_other_essays_are_not_read(spark, tmp_path, file_by_file):
    for part, essays in enumerate((["a", "b"], ["c"], ["d", "a"])):
        events = [(essay, 10 * part + i, 5000 * i, 5000 * i + 50, i) for essay in essays for i in range(3)]
        frame = spark.createDataFrame(events, "id string, event_id long, down_time long, up_time long, word_count long")
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/keystrokes.parquet")
    found = {row["id"]: row["events"] for row in jobs.keystroke_stream_progress(spark, str(tmp_path)).collect()}
    assert found == {"a": 6, "b": 3, "c": 3, "d": 3}
    assert [0, 1, 2] not in file_by_file and max(map(len, file_by_file)) == 2
