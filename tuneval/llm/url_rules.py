"""Allow and block rules for URLs, looked up in a trie of host labels and path segments."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tuneval.llm.tables import read_table

PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Rules for the crawl: commercial hosts are in, apart from these language sections.
CRAWL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
               ("block", "net/es/"), ("block", "net/fr/"))


class Rule(NamedTuple):
    """What a rule says, and the host and path prefix it is for, as in ``example.com/en/``."""

    verdict: str
    prefix: str


class HostNode:
    """A host suffix: its longer suffixes by their next label, and the root of its path rules."""

    def __init__(self) -> None:
        self.labels: dict[str, HostNode] = {}
        self.paths: PathNode | None = None


class PathNode:
    """A path up to a slash: deeper ones by segment, and rules that end within the next segment."""

    def __init__(self) -> None:
        self.segments: dict[str, PathNode] = {}
        self.partial: dict[str, Rule] = {}
        self.rule: Rule | None = None


class RuleTrie:
    """Finds the rule with the longest host, and of those the one with the longest path.

    Where one prefix is both allowed and blocked, it is blocked.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.root = HostNode()
        for verdict, prefix in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule allows or blocks: {verdict!r}")
            host, slash, path = prefix.partition("/")
            node = self.root
            for label in reversed(host.translate(ASCII_LOWER).split(".")):
                node = node.labels.setdefault(label, HostNode())
            node.paths = node.paths or PathNode()
            self._add_path(node.paths, slash + path, Rule(verdict, host.translate(ASCII_LOWER) + slash + path))

    @staticmethod
    def _add_path(node: PathNode, path: str, rule: Rule) -> None:
        *whole, rest = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, PathNode())
        old = node.partial.get(rest) if rest else node.rule
        if old and old.verdict == "block":
            return
        if rest:
            node.partial[rest] = rule
        else:
            node.rule = rule

    def find(self, host: str, path: str) -> Rule | None:
        found, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            found = (node.paths and self._find_path(node.paths, path)) or found
        return found

    @staticmethod
    def _find_path(node: PathNode, path: str) -> Rule | None:
        found, segments = node.rule, path.split("/")
        for i, segment in enumerate(segments):
            if node.partial:
                starts = (segment[:n] for n in range(len(segment), 0, -1))
                found = next((node.partial[s] for s in starts if s in node.partial), found)
            # The last segment has no slash after it, so no rule for a folder fits it.
            node = node.segments.get(segment) if i < len(segments) - 1 else None
            if node is None:
                break
            found = node.rule or found
        return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without a ``://``."""
    parts = PARTS.search(url or "")
    return (parts[1].translate(ASCII_LOWER), parts[2]) if parts else ("", "")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow",
               url: str = "url", max_rules: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    A rule fits its host and all subdomains where the path starts with the rule's path; the
    longest wins, and without one the verdict is ``default``. Null and malformed URLs have an
    empty host and path and get the default. Columns of ``pages`` with these names are replaced.

    The trie goes to every task along with the function, so the number of rules is bounded by ``max_rules``; for more,
    call this once for each part of the rules, cut by host suffix.
    """
    rules = [Rule(*r) for r in rules]
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are too many to send to every task (max_rules={max_rules})")
    trie = RuleTrie(rules)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judged(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for host, path in map(split_url, urls):
            rule = trie.find(host, path)
            rows.append((host, path, rule and rule.prefix, rule.verdict if rule else default))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    names = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in names]
    return (pages.select(*kept, judged(F.col(url).cast("string")).alias("judged__"))
            .select(*kept, *(F.col(f"judged__.{n}").alias(n) for n in names)))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which crawled pages the crawl rules allow."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), CRAWL_RULES).drop("url")
