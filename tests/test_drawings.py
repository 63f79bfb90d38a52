"""Drawings at each predict event against painting every canvas from scratch."""

from __future__ import annotations

import random

import numpy as np
import pytest
from inkframe.operators import drawings
from inkframe.plans import pen as P
from pen_replay import render

SCHEMA = "event_id long, canvas_id long, seq long, ts long, kind string, x int, y int, eraser boolean, pen_width int"
COLUMNS = ["event_id", "canvas_id", "seq", "ts", "kind", "x", "y", "eraser", "pen_width"]


def made_up_events(seed: int, n: int) -> list[tuple]:
    """Invented pad events: canvas 1 has most of them, with runs of undos that reach far back."""
    pick = random.Random(seed)
    rows, kind = [], "move"
    for i in range(n):
        kind = pick.choice(["move"] * 6 + ["release", "Undo ", "predict", "focus"]) if pick.random() < 0.7 or kind == "move" else kind
        x = None if pick.random() < 0.03 else pick.randint(-20, 280)
        rows.append((i + 1, pick.choice([1, 1, 1, 2, 3]), i * 3 // 2, i, kind, x, pick.randint(-10, 75), pick.random() < 0.2, pick.choice([None, 1, 2, 5, 9])))
    rows += pick.sample(rows, n // 20)
    pick.shuffle(rows)
    return rows


def drawn(df):
    return {r["event_id"]: (r["canvas_id"], r["seq"], r["n_segments"], bytes(r["pixels"])) for r in df.collect()}


@pytest.mark.parametrize("size, piece", [(1_000, 1_000), (40, 16), (5, 3), (1, 1)])
def test_drawings_match_plain_painting(spark, size, piece):
    rows = made_up_events(4, 260)
    got = drawn(drawings.render(spark.createDataFrame(rows, SCHEMA).repartition(3), size, piece))
    assert got == render([dict(zip(COLUMNS, r)) for r in rows])


def test_blocks_change_nothing_on_the_tables(spark, odd_dir):
    events = P.read_events(spark, odd_dir)
    whole = drawn(drawings.render(events))
    assert whole and whole == drawn(drawings.render(events, 200, 20_000))


def test_no_events(spark):
    assert drawings.render(spark.createDataFrame([], SCHEMA)).count() == 0
