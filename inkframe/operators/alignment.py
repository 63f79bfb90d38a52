"""Positional character alignment between a label and a prediction.

Comparison is by position, not edit distance. With ``n`` the shorter length:

- *head* pairs indexes ``0..n-1`` of both strings;
- *wrapped tail* pairs the first characters, then the ``j``-th character from
  the end of both for ``j = 1..n-1`` (index ``-j``, with ``-0`` being 0). This is
  how the recurrent recogniser has always been scored.

Everything here is a native Spark expression (higher-order array functions), so
alignment and its counts stay in the JVM and never explode rows unless the pairs
themselves are the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD = "head"
WRAPPED_TAIL = "wrapped_tail"


def default_alignment(model: Column) -> Column:
    """True where a model is scored with wrapped-tail alignment (the recurrent one)."""
    return model == F.lit("rnn")


def _tail_flag(alignment: str | Column) -> Column:
    if isinstance(alignment, Column):
        return alignment
    if alignment == HEAD:
        return F.lit(False)
    if alignment == WRAPPED_TAIL:
        return F.lit(True)
    raise ValueError(f"unknown alignment {alignment!r}")


def overlap_length(a: Column, b: Column) -> Column:
    """``n``: the number of compared pairs."""
    return F.least(F.length(a), F.length(b))


def _indexes(a: Column, b: Column) -> Column:
    n = overlap_length(a, b)
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _position(j: Column, tail: Column) -> Column:
    """1-based (or negative, from the end) substring position of pair ``j``."""
    return F.when(tail & (j > 0), -j).otherwise(j + 1)


def _char(s: Column, j: Column, tail: Column) -> Column:
    return F.substr(s, _position(j, tail), F.lit(1))


def aligned_pairs(a: Column, b: Column, alignment: str | Column = HEAD) -> Column:
    """``array<struct<pos, true_char, pred_char>>`` of the aligned characters."""
    tail = _tail_flag(alignment)
    return F.transform(
        _indexes(a, b),
        lambda j: F.struct(j.alias("pos"), _char(a, j, tail).alias("true_char"),
                           _char(b, j, tail).alias("pred_char")),
    )


def match_count(a: Column, b: Column, alignment: str | Column = HEAD) -> Column:
    """Number of aligned pairs whose characters are equal (case-sensitive)."""
    tail = _tail_flag(alignment)
    return F.size(F.filter(_indexes(a, b), lambda j: _char(a, j, tail) == _char(b, j, tail)))


def squared_codepoint_error(a: Column, b: Column, alignment: str | Column = HEAD) -> Column:
    """Sum over aligned pairs of the squared code-point difference."""
    tail = _tail_flag(alignment)
    return F.aggregate(
        _indexes(a, b),
        F.lit(0).cast("bigint"),
        lambda acc, j: acc + F.pow(F.ascii(_char(a, j, tail)) - F.ascii(_char(b, j, tail)), 2).cast("bigint"),
    )


def explode_pairs(scored: DataFrame, alignment: str | Column | None = None,
                  keep: tuple[str, ...] = ("model", "row_no", "filename")) -> DataFrame:
    """One row per aligned character pair of each scored row.

    ``alignment`` defaults to head for crnn and cnn and wrapped tail for rnn.
    """
    align = default_alignment(F.col("model")) if alignment is None else alignment
    return scored.select(
        *keep, F.inline(aligned_pairs(F.col("identity"), F.col("prediction"), align))
    ).select(*keep, F.col("pos").cast("int").alias("pos"), "true_char", "pred_char")
