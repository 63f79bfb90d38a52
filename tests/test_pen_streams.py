"""Pen streams: split the event table into arriving files, stop and restart, compare with batch."""

from __future__ import annotations

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck
from inkframe.operators import drawings
from inkframe.plans import pen as P
from inkframe.plans import pen_sql as S
from inkframe.streaming import pen_streams as PS



def _arrivals(tables: str, folder: str, parts: int) -> list[str]:
    """The event table cut, in file order, into ``parts`` files that arrive one at a time."""
    table = pq.read_table(os.path.join(tables, "pen_events.parquet"))
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        names.append(os.path.join(folder, f"part-{i:03d}.parquet"))
        pq.write_table(table.slice(i * step, step), names[-1])
    return names


def _run_in_two_sittings(spark, tables, tmp_path, start):
    src = tmp_path / "incoming"
    staged = tmp_path / "staged"
    src.mkdir()
    staged.mkdir()
    names = _arrivals(tables, str(staged), 5)
    out = str(tmp_path / "job")
    for name in names[:2]:
        os.rename(name, src / os.path.basename(name))
    start(PS.read_pen_stream(spark, str(src)), out).awaitTermination()
    for name in names[2:]:  # more files arrive while the job is stopped
        os.rename(name, src / os.path.basename(name))
    start(PS.read_pen_stream(spark, str(src)), out).awaitTermination()
    return out


@pytest.mark.parametrize("which, block", [("small_dir", 7), ("odd_dir", 100)])
def test_drawing_stream_equals_batch(spark, request, which, block, tmp_path):
    tables = request.getfixturevalue(which)
    out = _run_in_two_sittings(spark, tables, tmp_path, partial(PS.start_drawings, block_events=block))
    rows = lambda df: sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in df.collect())
    assert rows(PS.drawings(spark, out)) == rows(drawings.render(P.read_events(spark, tables)))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_window_stream_matches_reference_sql(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    out = _run_in_two_sittings(spark, tables, tmp_path, PS.start_windows)
    assert_same_rows(PS.activity_windows(spark, out), duck(tables), S.PEN_ACTIVITY_WINDOWS_SQL)


@pytest.mark.parametrize("job, batch", [
    (PS.pen_activity_windows, lambda events: PS.window_counts(events.dropDuplicates(["event_id"]))),
    (PS.render_drawings_stream, drawings.render)])
def test_an_event_table_of_many_files(spark, small_dir, tmp_path, job, batch):
    events = P.read_events(spark, small_dir)
    spark.read.parquet(f"{small_dir}/pen_events.parquet").repartition(3).write.parquet(f"{tmp_path}/in/pen_events.parquet")
    found, want = job(spark, f"{tmp_path}/in", f"{tmp_path}/out"), batch(events)
    assert found.count() == want.count() > 0
    assert found.select(want.columns).exceptAll(want).isEmpty()
