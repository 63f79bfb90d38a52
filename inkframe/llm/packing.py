"""Pack documents tightly into training sequences of fixed length, keeping copies apart.

Documents are dealt into shards of bounded size by a hash, and every shard is packed on its
own: longest document first, each into the bin with the least room that still fits and has
no conflict. Open bins are ordered by the room they have left, and carry their sources and a
bitmap of the groups of near copies they hold a document of; the search goes on from the tightest fit to the next
until a compatible bin is found.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.ngram_join import group_similar

SHARD_DOCS = 20_000


def copy_groups(docs: DataFrame) -> DataFrame:
    """(version, component_id) of the distinct texts linked with others; ``component_id`` is the group's smallest version."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    return group_similar(texts).where("doc_id != component_id").select("version", "component_id").distinct()


class OpenBins:
    """Bins in order of the room they have left, with their bitmaps."""

    def __init__(self) -> None:
        self.rooms: list[int] = []
        self.bins: dict[int, list[tuple[int, int, dict]]] = {}

    def take(self, size: int, marks: int, source: str, per_source: int) -> tuple[int, int, int, dict] | None:
        """Remove and return the tightest bin that has room and no conflict: room, number, marks, sources."""
        for at in range(bisect_left(self.rooms, size), len(self.rooms)):
            level = self.bins[room := self.rooms[at]]
            for k, (number, bitmap, sources) in enumerate(level):
                if not bitmap & marks and sources.get(source, 0) < per_source:
                    level.pop(k)
                    if not level:
                        del self.bins[room], self.rooms[at]
                    return room, number, bitmap, sources
        return None

    def put(self, room: int, number: int, bitmap: int, sources: dict) -> None:
        if room not in self.bins:
            insort(self.rooms, room)
            self.bins[room] = []
        self.bins[room].append((number, bitmap, sources))


def pack_shard(docs: pd.DataFrame, capacity: int, per_source: int) -> Iterator[tuple[int, int, int, int]]:
    """(row, bin, start, length) of each piece of the shard's documents."""
    docs = docs.sort_values(["rest", "doc_id", "length"], ascending=[False, True, True], kind="stable")
    bins, used = OpenBins(), 0
    least = docs["rest"].min()
    # Only groups with several documents here need a bit.
    shared = docs["copies"].where(docs["copies"].duplicated(keep=False))
    for row, length, rest, source, group in zip(docs.index, docs["length"], docs["rest"], docs["source"], pd.factorize(shared)[0].tolist(), strict=True):
        for start in range(0, length - rest, capacity):
            yield row, used, start, capacity
            used += 1
        if not rest and length:
            continue
        marks = 1 << group if group >= 0 else 0
        if (found := bins.take(rest, marks, source, per_source)) is None:
            found = capacity, used, 0, {}
            used += 1
        room, number, bitmap, sources = found
        sources[source] = sources.get(source, 0) + 1
        if room - rest >= least:
            bins.put(room - rest, number, bitmap | marks, sources)
        yield row, number, length - rest, rest


def pack_best_fit(docs: DataFrame, capacity: int = 16_384, per_source: int = 4) -> DataFrame:
    """Deal whole documents into bins of ``capacity`` characters.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns one row for each piece:
    ``shard`` and ``bin`` (together they name a training sequence), ``place`` (order in the
    bin, from 0), ``doc_id``, ``start`` and ``length`` (in characters of the text), and ``version``,
    the ``xxhash64`` of the text, by which a piece finds its text whatever the ids are. A
    document longer than a bin fills bins of its own, and only its rest shares one. No bin
    holds two documents of one group of near copies (see ``group_similar``), nor more than ``per_source`` (rests of) documents from one source;
    a null source is a source. Null and empty texts take a place of length 0; repeated
    rows are packed as often as they come.
    """
    length = F.coalesce(F.length("text"), F.lit(0))
    items = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"), length.cast("long").alias("length"),
        (length % capacity).cast("long").alias("rest"), F.xxhash64("text").alias("version"),
        F.coalesce(F.rlike("text", F.lit(r"[^ \t-\r]")), F.lit(False)).alias("has_words"))
    group = F.when(F.col("has_words"), F.coalesce("component_id", "version"))
    # As text, since numbers with nulls among them would reach pandas as inexact floats.
    items = items.join(copy_groups(docs), "version", "left").withColumn("copies", group.cast("string")).drop("component_id", "has_words")
    shards = max(1, -(-docs.count() // SHARD_DOCS))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.reset_index(drop=True)
        out = pd.DataFrame(pack_shard(shard, capacity, per_source), columns=["row", "bin", "start", "length"])
        out["doc_id"], out["shard"] = shard["doc_id"].astype("Int64").array[out["row"]], shard["shard"].iloc[0]
        out["version"] = shard["version"].array[out["row"]]
        out["place"] = out.groupby("bin").cumcount()
        return out[["shard", "bin", "place", "doc_id", "start", "length", "version"]]

    shard = F.pmod(F.xxhash64("doc_id", "length", "version"), F.lit(shards))
    return items.withColumn("shard", shard).groupBy("shard").applyInPandas(
        pack, "shard long, bin long, place long, doc_id long, start long, length long, version long")
