"""Plain-Python replay of the drawing rules, one canvas at a time, for tests."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from functools import cache

KINDS = {"move", "release", "undo", "predict"}


def replay(rows):
    """``rows``: dicts with the pen_events columns. Returns {(canvas, seq): (segment, survived)}."""
    seen, by_canvas = set(), defaultdict(list)
    for r in rows:
        if r["event_id"] in seen:
            continue
        seen.add(r["event_id"])
        kind = (r["kind"] or "").strip().lower()
        if kind in KINDS:
            by_canvas[r["canvas_id"]].append((r["seq"], r["event_id"], kind, r))
    out = {}
    for canvas, evs in by_canvas.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        prev, stack = None, []
        for seq, _, kind, r in evs:
            if kind == "move" and r["x"] is not None and r["y"] is not None:
                if prev is not None:
                    width = 20 if r["eraser"] else (r["pen_width"] if r["pen_width"] is not None else 2)
                    out[(canvas, seq)] = [(prev[0], prev[1], r["x"], r["y"], r["eraser"], width), True]
                    stack.append((canvas, seq))
                prev = (r["x"], r["y"])
            elif kind in ("move", "release"):
                prev = None
            elif kind == "undo" and stack:
                out[stack.pop()][1] = False
    return {k: (tuple(v[0]), v[1]) for k, v in out.items()}


def render(rows):
    """{event_id: (canvas_id, seq, n_segments, pixels)} of every predict event, each canvas painted from scratch."""
    out, seen = {}, set()
    by_canvas = defaultdict(list)
    for r in rows:
        if r["event_id"] not in seen and (r["kind"] or "").strip().lower() in KINDS:
            seen.add(r["event_id"])
            by_canvas[r["canvas_id"]].append(r)
    for canvas, events in by_canvas.items():
        events.sort(key=lambda r: (r["seq"], r["event_id"]))
        pen, stack = None, []
        for r in events:
            kind = r["kind"].strip().lower()
            if kind == "undo":
                stack = stack[:-1]
            elif kind == "predict":
                out[r["event_id"]] = (canvas, r["seq"], len(stack), pixels(stack))
            else:
                here = (r["x"], r["y"]) if kind == "move" and r["x"] is not None and r["y"] is not None else None
                if pen and here:
                    width = 20 if r["eraser"] else 2 if r["pen_width"] is None else r["pen_width"]
                    stack = [*stack, (pen, here, width, 0 if r["eraser"] else 255)]
                pen = here
    return out


def covers(x, y, start, end, width):
    """Whether (x, y) is at most half a width from the segment, in fractions."""
    (x0, y0), (x1, y1) = start, end
    length = (x1 - x0) ** 2 + (y1 - y0) ** 2
    t = min(Fraction(1), max(Fraction(0), Fraction((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0), length))) if length else 0
    return 4 * ((x - x0 - t * (x1 - x0)) ** 2 + (y - y0 - t * (y1 - y0)) ** 2) <= width * width


@cache
def covered(start, end, width):
    """All canvas pixels that a segment covers, as places in the turned image."""
    (x0, y0), (x1, y1) = start, end
    return [x * 64 + 63 - y for x in range(max(0, min(x0, x1) - width), min(255, max(x0, x1) + width) + 1)
            for y in range(max(0, min(y0, y1) - width), min(63, max(y0, y1) + width) + 1) if covers(x, y, start, end, width)]


def pixels(stack):
    """The canvas of 64 x 256 turned clockwise, painted from the bottom up."""
    out = bytearray(256 * 64)
    for start, end, width, ink in stack:
        for place in covered(start, end, width):
            out[place] = ink
    return bytes(out)
