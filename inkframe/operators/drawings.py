"""Render each drawing canvas as it stood at every predict event, from the pen event log.

Drawing rules are those of :mod:`inkframe.operators.pen`. Segments lie on a stack: an undo
takes the top one away, and a predict shows what is left, painted from the bottom up.

One canvas may hold a large share of all events, so canvases are cut into blocks of about
``size`` events that are painted apart. A block paints the segments that it adds itself. What
lies below them is known by number only: how many segments of earlier blocks its undos took
away (its depth). One pass over a row per block finds, for every depth that somebody looks at,
the earlier block whose segments are on top there, and how many of them are left. Those parts
are painted as layers and laid over each other in pairs, so a chain of n blocks takes log n
steps. Only canvases with more than one block take part in this.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from inkframe.imaging.strokes import ERASER, PEN, Board, lay_over, model_pixels, pack, unpack
from inkframe.operators.pen import DEFAULT_PEN_WIDTH, ERASER_WIDTH, KINDS, kind_norm
from inkframe.session import materialize

BLOCK_EVENTS = 1 << 16
#: Seq values in the finest pieces from which blocks are made.
PIECE = 1 << 16
ROWS_OUT = 256
KEY = ["canvas_id", "block"]

BLOCKS = "canvas_id long, block long, taken long, left long, depths array<long>"
LINKS = "canvas_id long, block long, depth long, inherited long, below_block long, below_height long"
LAYERS = "event_id long, canvas_id long, seq long, block long, depth long, height long, layer binary"


def blocks_of(events: DataFrame, size: int = BLOCK_EVENTS, piece: int = PIECE) -> DataFrame:
    """Known events, once each, with their ``block``: consecutive pieces of the canvas with about ``size`` events.

    Copies of an event share canvas and seq, hence the block, so one shuffle serves all that follows.
    """
    events = events.withColumn("kind", kind_norm()).where(F.col("kind").isin(*KINDS)).withColumn("piece", F.floor(F.col("seq") / piece))
    pieces = events.groupBy("canvas_id", "piece").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("canvas_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    later = pieces.select("canvas_id", "piece", F.floor(F.sum("n").over(earlier) / size).alias("block")).where("block > 0")
    width = F.when(F.col("eraser"), ERASER_WIDTH).otherwise(F.coalesce("pen_width", F.lit(DEFAULT_PEN_WIDTH)))
    events = events.join(later, ["canvas_id", "piece"], "left").select(
        "canvas_id", F.coalesce("block", F.lit(0)).alias("block"), "seq", "event_id", "kind", "x", "y", width.alias("width"),
        F.when(F.col("eraser"), ERASER).otherwise(PEN).alias("ink"))
    # With their number given, small partitions stay apart: painting takes long for the bytes it reads.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(tasks, *KEY).dropDuplicates([*KEY, "event_id"])


def chained_blocks(events: DataFrame) -> DataFrame:
    """Blocks of canvases with several: their first event and the point that the block before left the pen at."""
    point = F.when(F.col("kind").isin("move", "release"), F.struct(
        "seq", "event_id", F.when(F.col("kind") == "move", F.col("x")).alias("x"), F.when(F.col("kind") == "move", F.col("y")).alias("y")))
    per = events.groupBy(*KEY).agg(F.max(point).alias("last"), F.min(F.struct("seq", "event_id")).alias("first"))
    earlier = Window.partitionBy("canvas_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = per.select(*KEY, "first.event_id", F.last("last", ignorenulls=True).over(earlier).alias("pen"),
                       F.count("*").over(Window.partitionBy("canvas_id")).alias("blocks"))
    return found.where("blocks > 1").select(*KEY, F.col("event_id").alias("first"), F.struct("pen.x", "pen.y").alias("pen"))


def in_order(events: DataFrame, extra: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Each block's events in drawing order; its ``columns`` of ``extra`` come with its first event alone."""
    joined = events.join(extra, KEY, how)
    first = F.col("event_id") == F.col("first")
    return joined.select(*events.columns, *[F.when(first, F.col(c)).alias(c) for c in columns]).sortWithinPartitions(*KEY, "seq", "event_id")


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Iterator[dict]]]:
    """The rows of each block in turn, from batches sorted by block; each must be read before the next."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 4096) for row in batch.slice(at, 4096).to_pylist())
    return groupby(rows, key=lambda row: (row["canvas_id"], row["block"]))


def replay(rows: Iterator[dict], board: Board) -> Iterator[tuple[dict, int]]:
    """Draw a block's events on ``board``; at each event also says how many segments of earlier blocks are undone by then."""
    depth, pen = 0, None
    for at, row in enumerate(rows):
        if at == 0 and row.get("pen") and row["pen"]["x"] is not None and row["pen"]["y"] is not None:
            pen = (row["pen"]["x"], row["pen"]["y"])
        if row["kind"] in ("move", "release"):
            here = (row["x"], row["y"]) if row["kind"] == "move" and row["x"] is not None and row["y"] is not None else None
            if pen and here:
                board.draw((*pen, *here, row["width"], row["ink"]))
            pen = here
        elif row["kind"] == "undo" and not board.undo():
            depth += 1
        yield row, depth


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's undos of earlier segments, own segments left at its end, and the depths that predicts see."""
    schema = pa.schema([("canvas_id", pa.int64()), ("block", pa.int64()), ("taken", pa.int64()), ("left", pa.int64()), ("depths", pa.list_(pa.int64()))])
    for (canvas, block), rows in grouped(batches):
        board, depth, seen = Board(), 0, set()
        for row, depth in replay(rows, board):
            if row["kind"] == "predict":
                seen.add(depth)
        yield pa.RecordBatch.from_pylist([dict(canvas_id=canvas, block=block, taken=depth, left=len(board.segments), depths=sorted(seen | {depth}))], schema)


def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each depth of each block: how many earlier segments are left, and the block and its height on top of them.

    Reads one canvas's blocks in order. A block's segments begin at the height it inherited less what
    it took away (its base); the latest earlier block with a base below a height holds the segment there.
    """
    names = ["canvas_id", "block", "depth", "inherited", "below_block", "below_height"]
    canvas, height, bases, owners = None, 0, [], []
    for (own, block), rows in grouped(batches):
        if own != canvas:
            canvas, height, bases, owners = own, 0, [], []
        (row,), out = rows, []
        for depth in row["depths"]:
            inherited = max(0, height - depth)
            if inherited:
                k = bisect_left(bases, inherited) - 1
                out.append((canvas, block, depth, inherited, owners[k], inherited - bases[k]))
        base = max(0, height - row["taken"])
        height = base + row["left"]
        while bases and bases[-1] >= base:
            bases.pop()
            owners.pop()
        bases.append(base)
        owners.append(block)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)


def layers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each predict sees of its own block, and the block's lowest segments up to each height asked for.

    The latter have no event and come with the depth that the block ends at.
    """
    names = [f.split()[0] for f in LAYERS.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    out: list[tuple] = []
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)
    for (canvas, block), rows in grouped(batches):
        board, depth, heights = Board(), 0, []
        for row, depth in replay(rows, board):
            heights = row.get("heights") or heights
            if row["kind"] == "predict":
                out.append((row["event_id"], canvas, row["seq"], block, depth, len(board.segments), pack(board.layer())))
            if len(out) >= ROWS_OUT:
                yield batch()
                out = []
        for height in sorted(heights, reverse=True):
            out.append((None, canvas, None, block, depth, height, pack(board.layer(height))))
            if len(out) >= ROWS_OUT:
                yield batch()
                out = []
    if out:
        yield batch()


def _in_pieces(fn: Callable) -> Callable:
    """A column function that works on ROWS_OUT rows at a time and hands them back before it takes the next."""
    def pieces(batches: Iterator) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for at in range(0, max(1, len(columns[0])), ROWS_OUT):
                own = [c[at:at + ROWS_OUT].to_pylist() for c in columns]
                yield pa.array(fn(*own) if own[0] else [], pa.binary())

    return F.arrow_udf(pieces, BinaryType(), F.ArrowUDFType.SCALAR_ITER)


@_in_pieces
def _lay_over(upper: list, lower: list) -> list[bytes]:
    both = lay_over(unpack(upper), unpack(lower))
    return [packed.tobytes() for packed in np.packbits(both.reshape(len(both), -1), axis=1)]


@_in_pieces
def _pixels(layer: list) -> list[bytes]:
    return [row.tobytes() for row in model_pixels(unpack(layer))]


def whole_layers(parts: DataFrame, below: DataFrame) -> DataFrame:
    """``canvas_id, block, height, layer``: all that lies at and below each height asked for.

    Each part names the part under it. In every step a part takes in what the part under it has by
    then, and goes on from where that one ends, so the steps grow with the logarithm of the chain.
    """
    under = below.select(*KEY, "depth", "below_block", "below_height")
    now = materialize(parts.join(under, [*KEY, "depth"], "left").select(*KEY, "height", "layer", "below_block", "below_height"))
    while not now.where("below_block is not null").isEmpty():
        lower = now.select("canvas_id", F.col("block").alias("below_block"), F.col("height").alias("below_height"),
                           F.col("layer").alias("lower"), F.col("below_block").alias("next_block"), F.col("below_height").alias("next_height"))
        now = materialize(now.join(lower, ["canvas_id", "below_block", "below_height"], "left").select(
            *KEY, "height", _lay_over("layer", "lower").alias("layer"),
            F.col("next_block").alias("below_block"), F.col("next_height").alias("below_height")))
    return now.select(*KEY, "height", "layer")


def render(events: DataFrame, size: int = BLOCK_EVENTS, piece: int = PIECE) -> DataFrame:
    """One row per distinct predict event: ``event_id, canvas_id, seq, n_segments, pixels``.

    ``n_segments`` are the canvas's segments drawn and not undone before the event; ``pixels`` show
    them as the recognisers read images: 256 rows of 64 bytes, ink 255 on 0.
    """
    events = materialize(blocks_of(events, size, piece))
    chained = materialize(chained_blocks(events))
    if chained.isEmpty():
        alone = events.sortWithinPartitions(*KEY, "seq", "event_id").mapInArrow(layers, LAYERS)
        return alone.select("event_id", "canvas_id", "seq", F.col("height").alias("n_segments"), _pixels("layer").alias("pixels"))
    blocks = in_order(events, chained, ["pen"], "inner").mapInArrow(summaries, BLOCKS)
    below = materialize(blocks.repartition("canvas_id").sortWithinPartitions(*KEY).mapInArrow(links, LINKS))
    asked = below.groupBy("canvas_id", F.col("below_block").alias("block")).agg(F.collect_set("below_height").alias("heights"))
    painted = in_order(events, chained.join(asked, KEY, "left"), ["pen", "heights"], "left").mapInArrow(layers, LAYERS)
    painted = materialize(painted)
    whole = whole_layers(painted.where("event_id is null"), below)
    whole = whole.withColumnsRenamed({"block": "below_block", "height": "below_height", "layer": "lower"})
    seen = below.join(whole, ["canvas_id", "below_block", "below_height"]).select(*KEY, "depth", "inherited", "lower")
    drawn = painted.where("event_id is not null").join(seen, [*KEY, "depth"], "left")
    return drawn.select("event_id", "canvas_id", "seq", (F.col("height") + F.coalesce("inherited", F.lit(0))).alias("n_segments"),
                        _pixels(_lay_over("layer", "lower")).alias("pixels"))
