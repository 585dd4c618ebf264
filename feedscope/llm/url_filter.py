"""Allow and block lists for URLs, held in one trie.

A rule is a host and the beginning of a path. It fits URLs on that host and all
its subdomains whose path begins with the rule's. The trie's edges are host
labels, last label first, and then path segments; a rule's last, possibly
unfinished segment is stored at the node before it. One walk down the trie
meets all rules that fit. The longest wins: the one with most host labels, of
those the one with the longest path, and block before allow for equal rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.tables import kept

#: Rules in one trie, which every Python worker holds: some hundred MB at most for
#: rules of usual length. A longer list is applied in several passes.
MOST_RULES = 1_000_000


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    def rank(self) -> tuple[int, int, str]:
        """Greater for rules that go first; 'block' sorts after 'allow'."""
        return len(_labels(self.host)), len(self.path), self.verdict


def _labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


class UrlTrie:
    """Nodes are numbers; edges and rules are kept in flat dictionaries."""

    def __init__(self, rules: Sequence[Rule]):
        self.edges: dict[tuple[int, str], int] = {}
        self.rules: dict[tuple[int, str], Rule] = {}
        self.sizes: dict[int, list[int]] = {}
        for rule in rules:
            *whole, rest = rule.path.split("/")
            node = 0
            for edge in [*_labels(rule.host), *(f"/{segment}" for segment in whole)]:
                node = self.edges.setdefault((node, edge), len(self.edges) + 1)
            known = self.rules.get((node, rest))
            if known is None or known.rank() < rule.rank():
                self.rules[node, rest] = rule
            if len(rest) not in self.sizes.setdefault(node, []):
                self.sizes[node] = sorted([*self.sizes[node], len(rest)], reverse=True)

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, if any."""
        segments = path.split("/")
        node, best = 0, self._longest_path(0, segments)
        for label in _labels(host):
            node = self.edges.get((node, label))
            if node is None:
                break
            best = self._longest_path(node, segments) or best
        return best

    def _longest_path(self, node: int, segments: list[str]) -> Rule | None:
        best = None
        for segment in segments:
            for size in self.sizes.get(node, ()):
                if found := self.rules.get((node, segment[:size])):
                    best = found
                    break
            node = self.edges.get((node, f"/{segment}"))
            if node is None:
                break
        return best


_FOUND = pa.struct([("host", pa.string()), ("path", pa.string()), ("verdict", pa.string())])


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        for batch in batches:
            hosts, paths, earlier = (batch.column(name).to_pylist() for name in ("host", "path", "found"))
            found = []
            for host, path, before in zip(hosts, paths, earlier):
                rule = trie.find(host, path)
                if before and (rule is None or Rule(**before).rank() >= rule.rank()):
                    rule = Rule(**before)
                found.append(rule and rule._asdict())
            at = batch.schema.get_field_index("found")
            yield batch.set_column(at, "found", pa.array(found, _FOUND))

    return search


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    key: str = "page_id",
    url: str = "url",
    most_rules: int = MOST_RULES,
) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages``.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path follows, up to ``?``, ``#`` or the
    end. ``rule`` is the rule that decided, host and path joined, and null where
    none fits and ``default`` decides.

    A null or empty URL, or one without ``://``, has an empty host and path.
    Rows are judged one by one, so repeated rows and keys and null keys stay as
    they are; long URLs are read whole, an empty table gives an empty result,
    and other columns are ignored.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    lower = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = pages.select(
        F.col(key).alias("key"),
        F.coalesce(lower, F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")).alias("path"),
        F.lit(None).cast("struct<host: string, path: string, verdict: string>").alias("found"),
    )
    spark = pages.sparkSession
    for first in range(0, len(rules), most_rules):
        if first:
            # Written in between, so that no worker holds two tries at once.
            found = kept(found, "judged-urls")
        trie = spark.sparkContext.broadcast(UrlTrie(rules[first:first + most_rules]))
        found = found.mapInArrow(_search(trie), found.schema)
    return found.select(
        F.col("key").alias(key),
        "host",
        "path",
        F.concat("found.host", "found.path").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
