"""Remove passages that already stand earlier in the corpus, to the byte.

Every byte goes that lies in a string of LENGTH bytes which also starts earlier. Such a
string and its copies choose the same anchor in themselves, the short byte run with the
lowest hash. Around each anchor lies a segment of text. Segments alone with their anchor are
done with, and of equal ones all but the earliest are repeats. Those that share an anchor but
differ meet in a suffix array, which brings their equal strings next to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkframe.llm.suffix_array import suffix_array
from inkframe.llm.text_bytes import BASE, Chunk, mix, powers, span_hash, text_chunks

LENGTH = 100
ANCHOR = 24
#: Bytes of text for each group of segments, and bytes sorted together in it.
SHARD_BYTES = 16 << 20
SORT_BYTES = 1 << 20


def segments(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, begin and end of each run of strings that share an anchor, and the chunk's prefix sums.

    Each string of LENGTH bytes within a document belongs to exactly one of these segments.
    """
    n, sums = len(chunk.data), chunk.sums()
    if n < LENGTH:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, sums
    begin = np.arange(n - ANCHOR + 1)
    hashes = span_hash(sums, begin, begin + ANCHOR)
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | begin.astype(np.uint64)
    wide, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= wide:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < wide:
        low = np.minimum(low[:width - wide], low[wide - width:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(chunk)), np.diff(chunk.starts))
    whole = doc[:n - LENGTH + 1] == doc[LENGTH - 1:]
    new, last = whole.copy(), whole.copy()
    new[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
    last[:-1] &= ~whole[1:] | (anchor[1:] != anchor[:-1])
    new, last = np.flatnonzero(new), np.flatnonzero(last)
    return hashes[anchor[new]], new, last + LENGTH, sums


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, segment, doc_id, start) of every segment; ``segment`` is the hash of its bytes."""
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            key, first, last, sums = segments(chunk)
            doc = np.searchsorted(chunk.starts, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(span_hash(sums, first, last).view(np.int64)), batch.column("doc_id").take(pa.array(chunk.first + doc)),
                 pa.array((first - chunk.starts[doc]).astype(np.int32))], names=["anchor", "segment", "doc_id", "start"])


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments asked for of each text, as (anchor, doc_id, version, start, size, bytes); later copies without bytes.

    A segment is told by its start and hash, so that of texts that share an id each gives its own.
    """
    for batch in batches:
        asked = batch.column("asked")
        counts = np.diff(asked.offsets.to_numpy())
        at = np.r_[0, np.cumsum(counts)]
        start, segment, later = (asked.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
        for chunk in text_chunks(batch.column("text")):
            key, first, last, sums = segments(chunk)
            if not len(first):
                continue
            own = slice(at[chunk.first], at[chunk.first + len(chunk)])
            doc = np.repeat(np.arange(len(chunk)), counts[chunk.first:chunk.first + len(chunk)])
            place = start[own] + chunk.starts[doc]
            k = np.minimum(np.searchsorted(first, place), len(first) - 1)
            right = (first[k] == place) & (span_hash(sums, first, last).view(np.int64)[k] == segment[own])
            k, doc, known = k[right], pa.array(chunk.first + doc[right]), later[own][right]
            data = chunk.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[k].view(np.int64)), batch.column("_id").take(doc), batch.column("version").take(doc),
                 pa.array(start[own][right].astype(np.int64)), pa.array(last[k] - first[k]),
                 pa.array([None if r else data[a:b] for r, a, b in zip(known, first[k], last[k], strict=True)], pa.binary())],
                names=["anchor", "doc_id", "version", "start", "size", "bytes"])


def repeats(parts: list[bytes], doc: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """For each part a mark at every string start whose string also starts at a smaller (doc, start)."""
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes + 1)
    begin = ends - sizes - 1
    text = np.frombuffer(b"\0".join([*parts, b"\0"]), np.uint8).astype(np.uint16) + np.uint16(2)
    text[ends - 1], text[-1] = 1, 0
    order = suffix_array(text, LENGTH)
    part = np.repeat(np.arange(len(parts)), sizes + 1)
    order = order[order < len(part)]
    order = order[ends[part[order]] - 1 - order >= LENGTH]
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(mix(text.astype(np.uint64)) * powers(BASE, len(text)), out=sums[1:])
    value = span_hash(sums, order, order + LENGTH)
    group = np.r_[0, np.cumsum(value[1:] != value[:-1])]
    own_doc, own_start = doc[part[order]], start[part[order]] + order - begin[part[order]]
    ranked = np.lexsort((own_start, own_doc, group))
    first = ranked[np.flatnonzero(np.r_[True, group[ranked][1:] != group[ranked][:-1]])]
    later = (own_doc != own_doc[first][group]) | (own_start != own_start[first][group])
    marks = np.zeros(len(text), bool)
    marks[order[later]] = True
    return [marks[a:a + n] for a, n in zip(begin, sizes, strict=True)]


def repeated_spans(shard: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, version, begin, end) of the bytes in strings that start earlier elsewhere."""
    known = shard["bytes"].isna()
    out = [shard.loc[known, ["doc_id", "version", "start", "size"]].to_numpy()]
    shard = shard[~known].sort_values("anchor", kind="stable")
    data, doc, version, start = (shard[c].to_numpy() for c in ("bytes", "doc_id", "version", "start"))
    total = np.r_[0, np.cumsum(shard["size"].to_numpy() + 1)]
    edge = np.flatnonzero(np.r_[True, np.diff(shard["anchor"].to_numpy()) != 0, True]) if len(shard) else [0]
    at = 0
    while at < len(edge) - 1:
        to = max(at + 1, int(np.searchsorted(total[edge], total[edge[at]] + SORT_BYTES, "right")) - 1)
        own = slice(edge[at], edge[to])
        for k, marks in enumerate(repeats(list(data[own]), doc[own], start[own]), edge[at]):
            if marks.any():
                change = np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8)))
                begin, end = change[::2], change[1::2] + LENGTH - 1
                out.append(np.column_stack([np.full(len(begin), doc[k]), np.full(len(begin), version[k]), start[k] + begin, end - begin]))
        at = to
    found = np.concatenate(out).astype(np.int64)
    return pd.DataFrame({"doc_id": found[:, 0], "version": found[:, 1], "begin": found[:, 2], "end": found[:, 2] + found[:, 3]})


def without_spans(batches: Iterator[pa.RecordBatch], keep_text: bool) -> Iterator[pa.RecordBatch]:
    """(n_bytes, n_removed, n_spans, kept_sha256, kept) of each text, the last only if asked for, beside ``row``'s columns."""
    for batch in batches:
        version, spans = batch.column("version").to_pylist(), batch.column("spans").to_pylist()
        rows: list[tuple] = []
        for text, own, cuts in zip(batch.column("text").cast(pa.binary()).to_pylist(), version, spans, strict=True):
            data, kept, at, removed, runs = text or b"", [], 0, 0, 0
            for begin, end in sorted((s["begin"], s["end"]) for s in cuts or () if s["version"] == own):
                if begin > at or not runs:
                    kept.append(data[at:begin])
                    runs += 1
                    at = begin
                if end > at:
                    removed += end - at
                    at = end
            kept.append(data[at:])
            data_left = b"".join(kept)
            rows.append((len(data), removed, runs, hashlib.sha256(data_left).hexdigest(), data_left.decode("utf-8", "ignore") if keep_text else None))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = [n for n in batch.schema.names if n not in ("text", "version", "spans")]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                         names=[*names, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Every row of ``docs`` (doc_id, text and others) with ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    A byte is removed if it lies in a string of LENGTH bytes that also starts in a document with
    a smaller id, or earlier in the same one. Spans are the maximal runs removed, and ``kept`` is
    the text without them (null unless ``keep_text``; characters cut in two are left out of it,
    not of the hash). A null text is empty. Rows that share an id count as versions of one
    document. Texts without an id come after all others, in an order of their own. ``text`` is dropped, and columns named as the new ones are replaced.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    others = [c for c in docs.columns if c not in ("text", *new)]
    # The last value is never taken. With it Spark knows that no key is null, and both joins below can share a shuffle.
    last = F.lit((1 << 63) - 1)
    nameless = last - F.pmod(F.xxhash64("text"), F.lit(1 << 60))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), nameless, last).alias("_id"), F.xxhash64("text").alias("version"), "text", *others)
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0)).alias("n")).first().n
    found = docs.select(F.col("_id").alias("doc_id"), "text").mapInArrow(anchors, "anchor long, segment long, doc_id long, start int")
    alike, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "segment")
    found = found.withColumns({
        "differ": F.min("segment").over(alike) != F.max("segment").over(alike),
        "later": F.struct("doc_id", "start") != F.min(F.struct("doc_id", "start")).over(equal)}).where("differ or later")
    asked = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("start", "segment", "later")).alias("asked"))
    # Both joins deal the same columns out by document, so that Spark moves the texts once.
    cut = docs.join(asked, "_id").mapInArrow(cut_segments, "anchor long, doc_id long, version long, start long, size long, bytes binary")
    shards = F.lit(max(1, -(-total // SHARD_BYTES)))
    shard = F.when(F.col("bytes").isNull(), F.pmod("doc_id", shards)).otherwise(F.pmod("anchor", shards))
    spans = cut.groupBy(shard.alias("shard")).applyInPandas(repeated_spans, "doc_id long, version long, begin long, end long")
    spans = spans.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("version", "begin", "end")).alias("spans"))
    own = [docs.schema[c] for c in others]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own), "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"])
    return docs.join(spans, "_id", "left").drop("_id").mapInArrow(lambda b: without_spans(b, keep_text), schema)
