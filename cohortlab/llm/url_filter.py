"""Allow and block lists for web addresses, matched through a host-and-path trie.

Rules are hand-kept lists, so the trie is a few megabytes at most and travels
to the tasks with the function.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.batches import record_batch

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 1_000_000

# Host: after the first "://" up to "/", "?", "#" or the end. Path: then up to "?", "#" or the end.
_ADDRESS = re.compile(r".*?://([^/?#]*)([^?#]*)", re.DOTALL)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class UrlRule:
    """``host`` and all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    """Children by label or path segment; rules that end inside the next segment, by the part they name."""

    children: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    endings: dict[str, UrlRule] = field(default_factory=dict)


class UrlTrie:
    """Reversed host labels, then path segments; the deepest rule on the walk wins.

    A rule on a longer host beats one on a shorter host; on one host the longer
    path wins. Of two rules for the same host and path, block wins.
    """

    def __init__(self, rules: Iterable[UrlRule]):
        self.root = _Node()
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"verdict of {rule.name} must be {ALLOW} or {BLOCK}")
            node = self.root
            for label in reversed(rule.host.translate(_LOWER).split(".")):
                node = node.children.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node = node.paths
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.children.setdefault(segment, _Node())
            if last not in node.endings or rule.verdict == BLOCK:
                node.endings[last] = rule

    def match(self, host: str, path: str) -> UrlRule | None:
        best, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if node.paths:
                best = self._longest_path(node.paths, segments) or best
        return best

    @staticmethod
    def _longest_path(node: _Node, segments: list[str]) -> UrlRule | None:
        best = None
        for segment in segments:
            fits = [part for part in node.endings if segment.startswith(part)]
            if fits:
                best = node.endings[max(fits, key=len)]
            node = node.children.get(segment)
            if node is None:
                break
        return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty for null or without "://"."""
    found = _ADDRESS.match(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


def filter_urls(
    pages: DataFrame, rules: list[UrlRule], id_column: str = "page_id", url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Judge every address: one row per input row with id, host, path, rule and verdict.

    ``rule`` is the winning rule's host and path, null where none fits; such
    addresses get ``default``. Null addresses and text without "://" have an
    empty host and path and so get ``default``. Repeated rows stay repeated; other
    columns are ignored. At most ``MAX_RULES`` rules are accepted.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; the trie is sent to every task and holds {MAX_RULES} at most")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))
    narrow = pages.select(id_column, url_column)
    id_type = narrow.schema[0].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            found = [trie.value.match(host, path) for host, path in parts]
            schema = pa.schema(
                [(id_column, batch.schema[0].type), *((name, pa.string()) for name in ("host", "path", "rule", "verdict"))]
            )
            yield record_batch(
                schema,
                [
                    batch.column(0),
                    [host for host, _ in parts],
                    [path for _, path in parts],
                    [rule and rule.name for rule in found],
                    [rule.verdict if rule else default for rule in found],
                ],
            )

    return narrow.mapInArrow(judge, f"`{id_column}` {id_type}, host string, path string, rule string, verdict string")
