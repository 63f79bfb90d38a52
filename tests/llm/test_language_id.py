"""Languages of held-out texts, and texts that no language fits."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from inkframe.llm import language_id
from inkframe.llm.language_id import identify_languages, learn_languages

# Made-up languages: words from different syllables.
SYLLABLES = {"xa": ["ka", "ro", "ti", "mé"], "xb": ["sch", "en", "ung", "ro"], "xc": ["щи", "да", "не", "по"]}


def sentence(pick, language, n):
    return " ".join("".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4))) for _ in range(n))


def test_held_out_texts_and_odd_ones(spark):
    pick = random.Random(8)
    draw = lambda n: [(sentence(pick, a, pick.randint(5, 60)), a) for a in SYLLABLES for _ in range(n)]
    learned = spark.createDataFrame([*draw(120), (None, "xa"), ("ka ro", None), ("", "xb"), ("12", "xc")], "text string, lang string")
    models = learn_languages(learned)
    assert models.languages == ["xa", "xb", "xc"]
    held_out = draw(100)
    docs = spark.createDataFrame([*held_out, (None, "n"), ("", "n"), ("1 !? 😀", "n"), ("qwxz jjvq " * 50, "junk")], "text string, score string")
    rows = identify_languages(docs, models).collect()
    hits = [r.lang_pred == a and r.accepted for r, (_, a) in zip(rows, held_out)]
    assert sum(hits) >= 0.99 * len(hits)
    assert [(r.lang_pred, r.score, r.accepted) for r in rows[-4:-1]] == [("und", 0.0, False)] * 3
    assert not rows[-1].accepted and rows[-1].lang_pred in models.languages
    assert all(0 <= r.score <= 1 for r in rows)


def test_probabilities_of_a_context_sum_to_one(spark):
    pick = random.Random(9)
    models = learn_languages(spark.createDataFrame([(sentence(pick, "xa", 400), "xa")], "text string, lang string"))
    import numpy as np

    from inkframe.llm.language_id import ALPHABET, LETTERS
    total, every = 0.0, np.unique(LETTERS)
    for c in every:
        chars = np.array([ord("k"), ord("a"), ord("r"), c], np.uint32)
        total += float(np.exp(models.log_probabilities(chars, np.array([3]))[0, 0]))
    assert abs(total + (ALPHABET - len(every)) * float(np.exp(models.log_probabilities(np.array([107, 97, 114, 0x4E00], np.uint32), np.array([3]))[0, 0])) - 1) < 1e-3


def test_without_labels_all_are_unknown(spark):
    docs = spark.createDataFrame([("ka ro", None)], "text string, lang string")
    assert [(r.lang_pred, r.accepted) for r in identify_languages(docs, learn_languages(docs)).collect()] == [("und", False)]


def plain_model(texts):
    """Interpolated Kneser-Ney by its definition: a function from up to four characters to the last one's probability."""
    orders = {4: Counter(f"   {t}"[k:k + 4] for t in texts for k in range(len(t)))}
    for n in (3, 2, 1):
        orders[n] = Counter(g[1:] for g in orders[n + 1])

    def probability(gram):
        if not gram:
            return 1 / language_id.ALPHABET
        counts = orders[len(gram)]
        once, twice = (sum(c == k for c in counts.values()) for k in (1, 2))
        discount = min(0.95, once / (once + 2 * twice)) if once and twice else 0.75
        after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        lower = probability(gram[1:])
        return max(counts[gram] - discount, 0) / sum(after) + discount * len(after) / sum(after) * lower if after else lower

    return probability


def test_cross_entropy_matches_the_definition(spark):
    pick = random.Random(11)
    texts = {a: [sentence(pick, a, 12) for _ in range(5)] for a in SYLLABLES}
    models = learn_languages(spark.createDataFrame([(t, a) for a, own in texts.items() for t in own], "text string, lang string"))
    asked = [sentence(pick, a, 5) for a in SYLLABLES] + ["ka zz щи"]
    found, _ = models.entropies(pa.array(asked))
    for k, a in enumerate(models.languages):
        probability = plain_model(texts[a])
        for text, value in zip(asked, found[:, k]):
            padded = f"   {text}"
            want = -sum(math.log(probability(padded[i:i + 4])) for i in range(len(text))) / len(text)
            assert abs(value - want) < 1e-3


def test_long_and_broken_texts(spark):
    pick = random.Random(12)
    models = learn_languages(spark.createDataFrame([(sentence(pick, a, 200), a) for a in SYLLABLES for _ in range(9)], "text string, lang string"))
    long = sentence(pick, "xb", 200_000)
    docs = spark.createDataFrame([(long.encode(),), (b"\xff\xfe ka ro \xe9 ti ka ro ti",), (b"\xe9",)], "raw binary").select(F.col("raw").cast("string").alias("text"))
    rows = identify_languages(docs, models).collect()
    assert [r.lang_pred for r in rows] == ["xb", "xa", "und"] and rows[0].letters == sum(map(str.isalpha, long))


def test_counts_are_whole_however_few_a_task_holds(monkeypatch):
    pick = random.Random(10)
    texts = [(a, sentence(pick, a, 30)) for a in SYLLABLES for _ in range(20)]
    batches = [pa.RecordBatch.from_pylist([{"lang": a, "text": t} for a, t in texts[k::7]]) for k in range(7)]
    expected = Counter((a, f"   {t} "[k:k + 4]) for a, t in texts for k in range(len(t)))
    for held in (8, 200, 1 << 18):
        monkeypatch.setattr(language_id, "HELD", held)
        found = Counter()
        for part in language_id.count_ngrams(iter(batches)):
            for r in part.to_pylist():
                found[r["lang"], r["ngram"]] += r["n"]
        assert {k: v for k, v in found.items() if not k[1].endswith(" ")} == {k: v for k, v in expected.items() if not k[1].endswith(" ")}


def test_all_texts_set_the_usual_entropy_and_the_limit(spark):
    pick = random.Random(14)
    texts = sorted({(sentence(pick, "xa", pick.randint(2, 9)), "xa") for _ in range(6_000)})
    models = learn_languages(spark.createDataFrame(texts + texts[:900], "text string, lang string"))
    found, count = models.entropies(pa.array([t for t, _ in texts]))
    middle = np.median(found[:, 0])
    above = (found[:, 0] - middle) * np.sqrt(np.minimum(count, language_id.STEADY))
    assert len(texts) > 4_000 and abs(models.usual[0] - middle) < 2e-4
    assert abs(models.limit[0] - 1.5 * max(np.quantile(above, 0.999), 10)) < 0.01


def test_repeated_ngrams_are_looked_up_once(spark, monkeypatch):
    pick = random.Random(15)
    models = learn_languages(spark.createDataFrame([(sentence(pick, a, 200), a) for a in SYLLABLES], "text string, lang string"))
    text = sentence(pick, "xa", 3)
    alone, _ = models.entropies(pa.array([text]))
    asked, find = [], language_id.Hashes.find
    monkeypatch.setattr(language_id.Hashes, "find", lambda self, wanted: asked.append(len(wanted)) or find(self, wanted))
    many, _ = models.entropies(pa.array([text] * 500))
    assert np.array_equal(many, np.repeat(alone, 500, axis=0))
    assert max(asked) <= len(text)
