"""Identify the language of texts with character language models.

Each language has an interpolated Kneser-Ney model over its letters. Spark counts the
character n-grams of all labelled texts and derives lower orders, discounts and probabilities
from all the counts. The models are sorted arrays of n-gram hashes with log probabilities, for
each language its own, and go to every task: they grow with the different n-grams that the
languages have, not with the number of texts. A text gets the language under which it has the lowest cross-entropy per
character, and is rejected where even that is far above what the language's own texts have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.llm.text_bytes import BASE, Chunk, cut_long, mix, text_chunks
from inkframe.session import materialize

ORDER = 4
#: Up to so many letters a cross-entropy is steadier the longer the text is.
STEADY = 400
#: Counts of n-grams that a task holds for each language before it merges them, and passes them on if too many stay.
HELD = 1 << 18
UNKNOWN = "und"
#: Characters among which an unseen one is equally likely.
ALPHABET = 0x10000

#: Letters in lower case; everything else is a space.
LETTERS = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x10000)], np.uint32)


def letters(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of a chunk's documents with single spaces between words, their documents, and letters per document.

    ORDER - 1 spaces stand before each document, so that no n-gram reaches over two. Bytes that are
    no UTF-8 count as characters without a letter.
    """
    try:
        chunk.data.tobytes().decode()
    except UnicodeDecodeError:
        texts = [chunk.data[a:b].tobytes().decode("utf-8", "replace").encode() for a, b in zip(chunk.starts[:-1], chunk.starts[1:])]
        chunk = Chunk(chunk.first, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    is_start = (chunk.data & 0xC0) != 0x80
    owner = np.repeat(np.arange(len(chunk)), np.diff(np.r_[0, np.cumsum(is_start)][chunk.starts]))
    chars = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    rare = np.flatnonzero(chars >= 0x10000)
    others = [c if chr(c).isalpha() else 32 for c in chars[rare]]
    chars = LETTERS[np.minimum(chars, 0xFFFF)]
    chars[rare] = others
    count = np.bincount(owner[chars != 32], minlength=len(chunk))
    keep = chars != 32
    keep[:-1] |= (chars[1:] != 32) & (owner[1:] == owner[:-1])
    chars, owner = chars[keep], owner[keep]
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
    pad = np.repeat(first, ORDER - 1)
    return np.insert(chars, pad, 32), np.insert(owner, pad, owner[pad]), count


def inner(owner: np.ndarray) -> np.ndarray:
    """Places whose ORDER characters up to there lie in one document."""
    return np.flatnonzero(owner[ORDER - 1:] == owner[:max(0, len(owner) - ORDER + 1)]) + ORDER - 1


def ngram_hashes(chars: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` characters that end at each of the places."""
    total = np.full(len(places), n, np.uint64)
    for k in range(n):
        total += chars[places - k].astype(np.uint64) * np.uint64(pow(BASE, k + 1, 1 << 64))
    return mix(total)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, ngram, n) of the texts in a task, a few rows for each n-gram; memory doesn't grow with the texts."""
    found: dict[str, list[tuple]] = {}

    def merged(parts: list[tuple]) -> tuple:
        keys, grams, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        keys, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
        return keys, grams[at], np.bincount(inverse, counts).astype(np.int64)

    def rows(name: str, grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        text = np.ascontiguousarray(grams, np.uint32).view(f"U{ORDER}").ravel()
        return pa.RecordBatch.from_arrays([pa.array([name] * len(text)), pa.array(text.tolist()), pa.array(counts)], names=["lang", "ngram", "n"])

    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for chunk in chain.from_iterable(map(cut_long, text_chunks(batch.column("text")))):
            chars, owner, _ = letters(chunk)
            places = inner(owner)
            lang = languages[chunk.first:chunk.first + len(chunk)]
            for name in set(lang):
                own = places[(lang == name)[owner[places]]]
                if len(own):
                    unique, at, counts = np.unique(ngram_hashes(chars, own, ORDER), return_index=True, return_counts=True)
                    parts = found.setdefault(name, [])
                    parts.append((unique, chars[own[at, None] + np.arange(1 - ORDER, 1)], counts))
                    if sum(len(p[0]) for p in parts) > HELD:
                        found[name] = [merged(parts)]
                        if len(found[name][0][0]) > HELD // 2:
                            yield rows(name, *found.pop(name)[0][1:])
    for name, parts in found.items():
        yield rows(name, *merged(parts)[1:])


class Hashes:
    """Sorted hashes with a value each. Hashes are spread evenly, so their first bits tell about where one stands."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)
        bits = max(1, (2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.front = np.searchsorted(self.keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the wanted hashes are there, and the values of those."""
        slot = (wanted >> self.shift).astype(np.int64)
        at = np.minimum(self.front[slot], len(self.keys) - 1)
        hit = self.keys[at] == wanted
        unsure = np.flatnonzero(~hit & (self.front[slot + 1] - at > 1))
        if len(unsure):
            at[unsure] = np.minimum(np.searchsorted(self.keys, wanted[unsure]), len(self.keys) - 1)
            hit[unsure] = self.keys[at[unsure]] == wanted[unsure]
        return hit, self.values[at[hit]]


@dataclass
class Models:
    """For each language and order log probabilities of n-grams and backoff weights of their contexts."""

    languages: list[str]
    ngrams: list[list[Hashes]] = field(default_factory=list)
    contexts: list[list[Hashes]] = field(default_factory=list)
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    def log_probabilities(self, chars: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log probability of the character at each place, given those before it: a column per language.

        Texts repeat most of their n-grams, so each different one is looked up once.
        """
        _, at, inverse = np.unique(ngram_hashes(chars, places, ORDER), return_index=True, return_inverse=True)
        places = places[at]
        out = np.zeros((len(places), len(self.languages)), np.float32)
        grams = [ngram_hashes(chars, places, n) for n in range(1, ORDER + 1)]
        before = [ngram_hashes(chars, places - 1, n) for n in range(ORDER)]
        for k in range(len(self.languages)):
            own, left = out[:, k], np.arange(len(places))
            for n in range(ORDER - 1, -1, -1):
                hit, value = self.ngrams[k][n].find(grams[n][left])
                own[left[hit]] += value
                left = left[~hit]
                hit, value = self.contexts[k][n].find(before[n][left])
                own[left[hit]] += value
            own[left] -= np.float32(np.log(ALPHABET))
        return out[inverse]

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character under each language, and number of letters, of every text."""
        out, counts, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64), np.ones(len(texts), np.int64)
        for chunk in chain.from_iterable(map(cut_long, text_chunks(texts))):
            chars, owner, count = letters(chunk)
            counts[chunk.first:chunk.first + len(chunk)] += count
            if not len(chars) or not self.languages:
                continue
            places = inner(owner)
            owner = owner[places]
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            out[chunk.first + owner[first]] -= np.add.reduceat(self.log_probabilities(chars, places), first, axis=0, dtype=np.float64)
            length[chunk.first + owner[first]] += np.diff(np.r_[first, len(owner)])
        return out / np.maximum(length - 1, 1)[:, None], counts


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Interpolated models from the counts (lang, ngram, n) of the highest order: (lang, size, ngram, value).

    ``value`` is the log probability of an n-gram's last character after the others. For a context
    ``size`` is negative and ``value`` the log weight of what the next lower order says after it.
    Lower orders count in how many contexts an n-gram follows.
    """
    orders = [counts.select("lang", "ngram", "n")]
    for size in range(ORDER - 1, 0, -1):
        orders.append(orders[-1].groupBy("lang", F.expr("substring(ngram, 2)").alias("ngram")).agg(F.count("*").alias("n")))
    found = lower = None
    for size, own in enumerate(reversed(orders), 1):
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = F.when((once > 0) & (twice > 0), F.least(F.lit(0.95), once / (once + 2 * twice))).otherwise(0.75)
        own = own.withColumn("before", F.expr(f"substring(ngram, 1, {size - 1})"))
        contexts = own.groupBy("lang", "before").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        contexts = contexts.join(own.groupBy("lang").agg(discount.alias("discount")), "lang")
        contexts = contexts.withColumn("weight", F.col("discount") * F.col("kinds") / F.col("total"))
        grams = own.join(contexts, ["lang", "before"])
        if lower is None:
            grams = grams.withColumn("below", F.lit(1 / ALPHABET))
        else:
            grams = grams.withColumn("after", F.expr("substring(ngram, 2)")).join(lower, ["lang", "after"])
        share = F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.col("total") + F.col("weight") * F.col("below")
        grams = materialize(grams.select("lang", "ngram", share.alias("share")))
        lower = grams.select("lang", F.col("ngram").alias("after"), F.col("share").alias("below"))
        rows = grams.select("lang", F.lit(size).alias("size"), "ngram", F.log("share").alias("value")).unionAll(
            contexts.select("lang", F.lit(-size), "before", F.log("weight")))
        found = rows if found is None else found.unionAll(rows)
    return found


def hash_strings(grams: np.ndarray, n: int) -> np.ndarray:
    """``ngram_hashes`` of strings of ``n`` characters."""
    total = np.full(len(grams), n, np.uint64)
    if n:
        chars = grams.astype(f"U{n}").view(np.uint32).reshape(-1, n).astype(np.uint64)
        for k in range(n):
            total += chars[:, n - 1 - k] * np.uint64(pow(BASE, k + 1, 1 << 64))
    return mix(total)


def learn_languages(texts: DataFrame) -> Models:
    """Models of all languages in ``texts``, which has ``text`` and ``lang``; rows with a null are left out.

    The counts cover every text. Without any labelled text there are no languages.
    """
    texts = texts.select("text", "lang").dropna()
    counts = texts.mapInArrow(count_ngrams, "lang string, ngram string, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    table = kneser_ney(materialize(counts)).toArrow()
    lang, size, ngram, value = (table.column(c).to_numpy() for c in ("lang", "size", "ngram", "value"))
    models = Models(sorted(set(lang)))
    for name in models.languages:
        own = lang == name
        pick = lambda n: own & (size == n)
        models.ngrams.append([Hashes(hash_strings(ngram[pick(n)], n), value[pick(n)]) for n in range(1, ORDER + 1)])
        models.contexts.append([Hashes(hash_strings(ngram[pick(-n)], n - 1), value[pick(-n)]) for n in range(1, ORDER + 1)])
    if not models.languages:
        return models
    calibrate(models, texts)
    return models


def calibrate(models: Models, texts: DataFrame) -> None:
    """Set each language's usual cross-entropy and how far a text may lie above it, from all its different texts.

    Values are rounded before they are counted, so that few are left for the quantiles however many texts there are.
    """
    shared = texts.sparkSession.sparkContext.broadcast(models)
    found = texts.select("lang", F.xxhash64("text").alias("version"), identify(shared)(F.col("text")).alias("own"))
    found = materialize(found.select("lang", "version", "own.lang_pred", "own.entropy", "own.letters").dropDuplicates(["lang", "version"]))
    found = found.where("letters > 0 and lang = lang_pred")

    def quantile(rows: DataFrame, value: Column, share: float) -> DataFrame:
        counts = rows.groupBy("lang", F.round(value, 4).alias("value")).count()
        return counts.groupBy("lang").agg(F.percentile("value", share, F.col("count")).alias("quantile"))

    usual = {r["lang"]: r["quantile"] for r in quantile(found, F.col("entropy"), 0.5).collect()}
    models.usual = np.array([usual.get(name, 0.0) for name in models.languages])
    models.limit = np.full(len(models.languages), np.inf)
    if not usual:
        return
    medians = texts.sparkSession.createDataFrame(list(usual.items()), "lang string, usual double")
    above = (F.col("entropy") - F.col("usual")) * F.sqrt(F.least("letters", F.lit(STEADY)))
    for row in quantile(found.join(F.broadcast(medians), "lang"), above, 0.999).collect():
        models.limit[models.languages.index(row["lang"])] = 1.5 * max(row["quantile"], 10.0)


def identify(shared):
    """A column function that gives a text's language, confidence, cross-entropy, letters and acceptance."""
    def of(texts: pa.Array) -> pa.Array:
        models: Models = shared.value
        entropy, count = models.entropies(texts)
        if not models.languages:
            entropy = np.full((len(texts), 1), np.inf)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        told = (count > 0) & bool(models.languages)
        behind = np.where(told[:, None], entropy - lowest[:, None], 0) * np.minimum(count, 50)[:, None]
        score = np.where(told, 1 / np.exp(-behind).sum(axis=1), 0.0)
        names = np.array([*models.languages, UNKNOWN], object)[np.where(told, best, -1)]
        accepted = told.copy()
        if models.limit is not None:
            accepted &= (lowest - models.usual[best]) * np.sqrt(np.minimum(count, STEADY)) <= models.limit[best]
        return pa.StructArray.from_arrays(
            [pa.array(names.tolist(), pa.string()), pa.array(score), pa.array(np.where(told, lowest, 0.0)), pa.array(count), pa.array(accepted)],
            names=["lang_pred", "score", "entropy", "letters", "accepted"])

    return F.arrow_udf(of, "lang_pred string, score double, entropy double, letters long, accepted boolean")


def identify_languages(docs: DataFrame, models: Models, text: Column | str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``entropy``, ``letters`` and ``accepted`` to every row, in place of such columns.

    ``lang_pred`` is the language of the lowest cross-entropy, with a ``score`` from 0 to 1;
    a null text, one without letters, and any text if no language was learned, is ``und``
    with score 0. ``accepted`` is false for these, and for texts whose cross-entropy is far
    above their language's usual one.
    """
    found = docs.withColumn("_found", identify(docs.sparkSession.sparkContext.broadcast(models))(F.col(text) if isinstance(text, str) else text))
    return found.withColumns({c: F.col("_found")[c] for c in ("lang_pred", "score", "entropy", "letters", "accepted")}).drop("_found")
