"""Secret scans against plain regular expressions, and what the ledger saves. All credentials are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from inkframe.llm import secret_scan
from inkframe.llm.secret_scan import RULES, Rule, find_secrets, find_spans

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PIECES = ["password", "Token", "API_KEY", "apikey", "secret", " ", "  ", ":", "=", "'", '"', "AKIA", "AKIAABCD1234EFGH56", "abc123==",
          "0123456789abcdef" * 2, "deadbeef", "é", "ſecret", "日本", "\n", "x", "=token=", "long-value_9/"]


def plainly(text):
    """The three basic kinds, as (rule, start, end)."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def test_spans_match_plain_expressions():
    pick = random.Random(7)
    for _ in range(3_000):
        text = "".join(pick.choices(PIECES, k=pick.randint(0, 12)))
        assert find_spans(text.encode(), list(RULES[:3])) == plainly(text), text


@pytest.mark.parametrize("rule, text", [
    ("private_key", "x -----BEGIN RSA PRIVATE KEY-----"), ("private_key", "-----BEGIN PRIVATE KEY-----"),
    ("repository_token", "ghp_" + "aB3" * 12), ("chat_token", "xoxb-1234-abcdefgh"), ("cloud_key", "AIza" + "x" * 35),
    ("payment_key", "sk_live_" + "A1" * 10), ("signed_token", "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl"), ("url_login", "db://me:pw@host/"),
])
def test_further_kinds(rule, text):
    assert [f[0] for f in find_spans(text.encode(), list(RULES))] == [rule]


def rows_of(df):
    return sorted((r["path"], r["version"], [tuple(f) for f in r["findings"]]) for r in df.collect())


@pytest.mark.parametrize("few", [0, 1_000])
def test_later_scans_read_only_what_is_new(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(secret_scan, "FEW_BLOBS", few)
    ledger, schema = str(tmp_path / "ledger"), "path string, version int, text string, blob int, findings int"
    first = [("a", 1, "token = abcdefgh", 0, 0), ("b", 1, None, 0, 0), ("c", 1, "", 0, 0), ("a", 1, "token = abcdefgh", 0, 0)]
    first += [(f"copy{k}", 1, "é AKIAABCD1234EFGH56", 0, 0) for k in range(5)]
    found = find_secrets(spark.createDataFrame(first, schema), ledger)
    assert found.columns == ["path", "version", "blob", "findings"]
    want = sorted((p, v, plainly(t or "")) for p, v, t, *_ in first)
    assert rows_of(found) == want and spark.read.parquet(ledger).count() == 3

    second = first + [("a", 2, "nothing here", 0, 0), ("moved", 1, "token = abcdefgh", 0, 0)]
    want = sorted((p, v, plainly(t or "")) for p, v, t, *_ in second)
    files = spark.createDataFrame(second, schema)
    assert rows_of(find_secrets(files, ledger)) == want and spark.read.parquet(ledger).count() == 4

    # A new version of one rule runs alone, on all contents, and takes the place of the old one.
    rules = (*RULES[:2], Rule("hex", "[a-h]{8}", version=2))
    newer = rows_of(find_secrets(files, ledger, rules))
    assert ("a", 1, [("assign", 0, 16), ("hex", 8, 16)]) in newer
    assert sorted(map(tuple, spark.read.parquet(ledger).groupBy(F.size("rules")).count().collect())) == [(1, 4), (len(RULES), 4)]
    assert rows_of(find_secrets(files, ledger)) == want


def test_no_files_and_broken_text(spark, tmp_path):
    files = spark.createDataFrame([(1, 1, b"\xff\xfe password: 12345678 \xff")], "path int, version int, raw binary")
    files = files.select("path", "version", F.col("raw").cast("string").alias("text"))
    assert find_secrets(files.limit(0), str(tmp_path / "none")).count() == 0
    assert rows_of(find_secrets(files, str(tmp_path / "some"))) == [(1, 1, [("assign", 3, 21)])]
