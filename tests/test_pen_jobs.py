"""Pen-event jobs against a plain replay of the drawing rules and reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from inkframe.plans import pen as P
from inkframe.plans import pen_sql as S
from pen_replay import replay


def _expected(spark, tables):
    return replay([r.asDict() for r in P.read_events(spark, tables).collect()])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_validate_matches_reference_sql(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    got = P.validate_pen_events(spark, tables, str(tmp_path / "out"))
    assert_same_rows(got, duck(tables), S.VALIDATE_PEN_EVENTS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_session_stats(spark, request, which):
    tables = request.getfixturevalue(which)
    want = _expected(spark, tables)
    stats = P.canvas_session_stats(spark, tables)
    by_canvas = {}
    for (canvas, _), (_, alive) in want.items():
        n, s = by_canvas.get(canvas, (0, 0))
        by_canvas[canvas] = (n + 1, s + int(alive))
    for r in stats.collect():
        assert (r["n_segments"], r["n_surviving"]) == by_canvas.get(r["canvas_id"], (0, 0))
    assert_same_rows(stats.drop("n_segments", "n_surviving"), duck(tables), S.CANVAS_COUNTS_SQL)
