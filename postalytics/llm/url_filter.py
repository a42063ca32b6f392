"""Allow and block lists for URLs, looked up in a trie over host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Rule = tuple[str, str, str]


class RuleTrie:
    """Rules (host, path, verdict) by reversed host labels, then path segments.

    A node is a dict of its children; a rule's own entry lies under ``None``
    and the start of an unfinished last segment under the key ``...``.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault((label,), {})
            *whole, rest = path.split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            if rest:
                node.setdefault(..., {})[rest] = (host + path, verdict)
            else:
                node[None] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The rule of the longest host that fits, and of its longest path; (None, None) without one."""
        best, node = (None, None), self.root
        for label in reversed(host.split(".")):
            node = node.get((label,))
            if node is None:
                break
            best = self._longest_path(node, path) or best
        return best

    @staticmethod
    def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
        best = node.get(None)
        segments = path.split("/")
        for depth, segment in enumerate(segments, 1):
            starts = node.get(..., {})
            best = next((starts[segment[:n]] for n in range(len(segment), 0, -1) if segment[:n] in starts), best)
            node = node.get(segment)
            if node is None or depth == len(segments):  # no slash ends the last segment
                break
            best = node.get(None, best)
        return best


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Judge every row's URL by the most specific allow or block rule.

    A rule (host, path, verdict) fits its host and all subdomains where the
    URL's path starts with the rule's path.  The longest host wins, then the
    longest path; a later rule replaces an equal earlier one.  The rules are
    configuration and travel with the job, so no data is shuffled.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (NULL if none fits) and
    ``verdict``.  NULL URLs and URLs without ``://`` have an empty host and
    path and get ``default``.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    texts = ("host", "path", "rule", "verdict")
    schema = T.StructType([pages.schema[id_col]] + [T.StructField(n, T.StringType()) for n in texts])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(url) for url in batch.column("_url").to_pylist()]
            rows = [(*part, *trie.value.find(*part)) for part in parts]
            rows = [(*row[:3], row[3] or default) for row in rows]
            columns = {n: pa.array([row[i] for row in rows], pa.string()) for i, n in enumerate(texts)}
            yield pa.RecordBatch.from_pydict({id_col: batch.column(id_col)} | columns)

    return pages.select(id_col, F.col(url_col).alias("_url")).mapInArrow(judge, schema)
