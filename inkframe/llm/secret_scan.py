"""Find credentials in every version of every file, reading each content only once.

Contents are addressed by their SHA-256 digest. A ledger, a Parquet folder that outlives the
scan, says which versions of which rules have read which content, and what they found. A scan
reads only contents with a rule version that is new to them, adds the findings to the ledger,
and joins those of all current rules back to every row with that content. So copies, moved
files and unchanged files cost nothing, and a changed rule runs alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.sources.files import table_exists

LEDGER = "blob binary, rules array<string>, findings array<struct<rule:string,start:bigint,end:bigint>>"
FINDINGS = "array<struct<rule:string,start:bigint,end:bigint>>"
#: Unread contents up to this number are sent to all tasks, which then pass on no other texts; about 64 MB.
FEW_BLOBS = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A pattern over a text's bytes. Change ``version`` whenever anything else changes."""

    name: str
    pattern: str
    least: int = 0  # matches whose ``group`` is shorter are dropped
    group: int = 0
    any_case: bool = False  # the text is read with A-Z in lower case; the pattern must be too
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)


@lru_cache(maxsize=64)
def compiled(pattern: str) -> re.Pattern[bytes]:
    return re.compile(pattern.encode())


def contents(texts: pa.Array) -> Iterator[bytes]:
    """The bytes of each text, one at a time; they need not be valid UTF-8."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def find_spans(data: bytes, rules: list[Rule]) -> list[tuple[str, int, int]]:
    """(rule, start, end) of every match, leftmost and not overlapping for each rule, counted in code points."""
    lower, found = None, []
    for rule in rules:
        if rule.any_case and lower is None:
            lower = data.lower()
        for match in compiled(rule.pattern).finditer(lower if rule.any_case else data):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                found.append((rule.name, *match.span()))
    if found and not data.isascii():
        before = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]
        found = [(name, int(before[start]), int(before[end])) for name, start, end in found]
    return found


def scanner(rules: tuple[Rule, ...]):
    """A column function from texts and the rules still to run on them to findings."""
    by_key = {rule.key: rule for rule in rules}

    @F.arrow_udf(FINDINGS)
    def scan(texts: pa.Array, pending: pa.Array) -> pa.Array:
        rows = [[dict(zip(("rule", "start", "end"), span)) for span in find_spans(data, [by_key[k] for k in keys])]
                for data, keys in zip(contents(texts), pending.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return scan


def address(text: str) -> Column:
    """The SHA-256 digest of a text, null as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def scan_unread(files: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> None:
    """Run every rule on the contents of ``files`` that its version has not read yet, and add the findings to ``ledger``."""
    spark = files.sparkSession
    current = F.array(*[F.lit(rule.key) for rule in rules])
    texts = files.select(address(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pending = current
    if table_exists(spark, ledger):
        read = spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
        read = read.groupBy("blob").agg(F.collect_set("rule").alias("read"))
        pending = F.array_except(current, F.coalesce("read", F.array().cast("array<string>")))
        unread = texts.select("blob").distinct().join(read, "blob", "left").where(F.size(pending) > 0).select("blob")
        if unread.count() <= FEW_BLOBS:
            texts = texts.join(F.broadcast(unread), "blob")
        texts = texts.dropDuplicates(["blob"]).join(read, "blob", "left")
    else:
        texts = texts.dropDuplicates(["blob"])
    texts = texts.withColumn("rules", pending).where(F.size("rules") > 0)
    texts.select("blob", "rules", scanner(rules)("text", "rules").alias("findings")).write.mode("append").parquet(ledger)


def find_secrets(files: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add ``findings``, the (rule, start, end) of every secret in the text, to each row; the text itself is left out.

    Rows are any versions of any files. Spans count in code points, the end is exclusive, and they
    come in order of their start, then of the rules. Null and empty texts have none; rows with equal
    texts have equal findings; a column named ``findings`` is replaced. ``ledger`` is a folder on the
    shared file system, made by the first scan. Two scans at once may both read a content, which
    changes no result: each ledger row holds all that some rules found in one content.
    """
    scan_unread(files, ledger, rules, text)
    spark = files.sparkSession
    place = F.create_map(*[c for k, rule in enumerate(rules) for c in (F.lit(rule.name), F.lit(k))])
    current = F.array(*[F.lit(rule.key) for rule in rules])
    rows = spark.read.schema(LEDGER).parquet(ledger).where(F.size("findings") > 0)
    # Findings of a rule come from the version that its ledger row names.
    version = lambda f: F.filter("rules", lambda key: F.substring_index(key, "@", 1) == f["rule"])[0]
    now = F.filter("findings", lambda f: F.array_contains(current, version(f)))
    spans = F.transform(now, lambda f: F.struct(f["start"], place[f["rule"]].alias("place"), f["end"], f["rule"]))
    found = rows.select("blob", F.explode(spans).alias("span")).groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    kept = [c for c in files.columns if c not in (text, "findings")]
    paths = files.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("file"), address(text).alias("blob"))
    findings = F.transform(F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)),
                           lambda s: F.struct(s["rule"].alias("rule"), s["start"].alias("start"), s["end"].alias("end")))
    return paths.join(found, "blob", "left").select("file.*", findings.alias("findings"))
