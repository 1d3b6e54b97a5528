"""URL filters: allow and block rules by host and path, the longest one wins.

Rules stand in a trie.  Its first levels are host labels from the right
(``org``, ``example``), so a rule on a host is met by all its subdomains; below
each host hangs a trie of path segments.  A URL is judged by one walk down,
whatever the number of rules.  The trie is sent to the tasks once; its size is
that of the rule list, which :func:`build_trie` bounds.

A rule's path matches by its characters: ``/en`` matches ``/english``, and
``/en/`` does not.  Longest means most characters of host and path together;
the longer host decides between equals, and of two rules for the same place
the block wins.  A URL that no rule fits gets the default verdict, as do null
URLs and texts without ``://``, which have an empty host and path.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000

#: (verdict, host, path) of the rules for a crawl of the example domains.
EXAMPLE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: Keys of a trie node that hold its path trie and its rules; no host label has a slash.
_PATHS, _RULES = "/paths", "/rules"


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    trie: dict = {}
    for n, (verdict, host, path) in enumerate(rules):
        if n >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} URL rules")
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, not {verdict!r}")
        node = trie
        for label in reversed(host.lower().split(".")) if host else ():
            node = node.setdefault(label, {})
        *segments, start = path.split("/")
        node = node.setdefault(_PATHS, {})
        for segment in segments:
            node = node.setdefault(segment, {})
        # The last segment may go on in the URL, so it is held apart as a start.
        starts = node.setdefault(_RULES, {})
        if starts.get(start, ("", ""))[1] != "block":
            starts[start] = (host.lower() + path, verdict)
    return trie


def judge(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule, as text, and the verdict for a host and path; None if no rule fits."""
    best, node = None, trie
    labels = reversed(host.split(".")) if host else iter(())
    segments = path.split("/")
    while node is not None:
        below = node.get(_PATHS)
        for segment in segments:
            if below is None:
                break
            starts = below.get(_RULES, {})
            for end in range(len(segment), -1, -1) if starts else ():
                found = starts.get(segment[:end])
                if found and (best is None or len(found[0]) >= len(best[0])):
                    best = found
            below = below.get(segment)
        node = node.get(next(labels, None))
    return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]] = EXAMPLE_RULES, default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``; existing columns of these names are replaced."""
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [judge(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"])

    host, path = url_parts(F.col("url"))
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*others, host.alias("host"), path.alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select(*others, "host", "path", "judged.*")


def allowed_pages(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = EXAMPLE_RULES) -> DataFrame:
    """The pages whose URL is allowed."""
    return judge_urls(pages, rules).filter("verdict = 'allow'").select(*pages.columns)
