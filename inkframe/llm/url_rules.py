"""Allow and block web pages by host and path rules.

A rule names a host and a path beginning, such as ``example.net/en/``. It fits that
host and all its subdomains, on paths that begin with the rule's path. Host labels are
reversed to canonical keys (``net.example.``), so a host's subdomains are exactly the
keys of one interval, and intervals either nest or lie apart. Each task sorts the hosts
of its batch and merges them with the sorted rules in one sweep, on a stack of the rules
whose intervals are open. Pages are never shuffled, so a host with a third of all pages
costs nothing extra, and a lost task is simply run again.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules that are sent to the executors at once; more rules take more sweeps.
RULES_PER_SWEEP = 200_000

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def host_key(host: str) -> str:
    """``a.example.net`` as ``net.example.a.``: a prefix of the keys of all its subdomains."""
    return ".".join(reversed(host.split("."))) + "."


def sweep(hosts: Iterable[str], rules: list[tuple[str, dict]]) -> Iterator[tuple[str, list[dict]]]:
    """Each host with the rules open at its key, outermost first.

    ``rules`` holds (host key, {path: rule}) in order of the keys.
    """
    stack: list[tuple[str, dict]] = []
    coming = iter([*rules, (None, {})])
    key, paths = next(coming)
    for at, host in sorted((host_key(h), h) for h in hosts):
        while key is not None and key <= at:
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            stack.append((key, paths))
            key, paths = next(coming)
        while stack and not at.startswith(stack[-1][0]):
            stack.pop()
        yield host, [paths for _, paths in stack]


def longest_fit(path: str, open_rules: list[dict]) -> tuple[str, str] | None:
    """The longest rule (host and path together) whose path begins ``path``; of equals the one with the longer host."""
    best = None
    for paths in open_rules:
        for n in {len(p) for p in paths}:
            if (rule := paths.get(path[:n])) and len(path) >= n and (best is None or len(rule[0]) >= len(best[0])):
                best = rule
    return best


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page, in place of columns of these names.

    ``rules`` has ``host``, ``path`` and ``verdict``. The longest fitting rule decides, and
    ``rule`` names it; where none fits, ``rule`` is null and ``verdict`` is ``default``. A
    null or malformed url has an empty host and path. Rules with a null field are left out;
    of two rules for one host and path the alphabetically first verdict holds.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    sweeps = max(1, -(-rules.count() // RULES_PER_SWEEP))
    part = F.pmod(F.xxhash64("host", "path"), F.lit(sweeps))
    out = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    out = out.withColumn("rule", F.lit(None).cast("struct<rule:string,verdict:string>"))
    for k in range(sweeps):
        found = judge([tuple(r) for r in rules.where(part == k).distinct().collect()])(F.col("host"), F.col("path"))
        longer = F.coalesce(F.length(found["rule"]) > F.length("rule.rule"), found["rule"].isNotNull())
        out = out.withColumn("rule", F.when(longer, found).otherwise(F.col("rule")))
    return out.withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.col("rule.rule")})


def judge(rules: list[tuple[str, str, str]]):
    """A column function of host and path that gives the longest rule fitting them."""
    keyed = sorted(((host_key(h), p, (h + p, v)) for h, p, v in rules), key=lambda r: (r[0], r[1], r[2][1]), reverse=True)
    ordered = [(k, {p: r for _, p, r in own}) for k, own in groupby(keyed, key=lambda r: r[0])][::-1]

    @F.pandas_udf("rule string, verdict string")
    def of(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        open_rules = dict(sweep(host.unique(), ordered))
        fits = [longest_fit(p, open_rules[h]) or (None, None) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame(fits, columns=["rule", "verdict"], dtype=object)

    return of
