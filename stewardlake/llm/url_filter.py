"""Allow or block URLs using a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    lit,
    regexp_extract,
    translate,
    when,
)

from stewardlake.llm.runtime import (
    Columns,
    save,
    share,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from stewardlake.llm.side_tables import collect_in_chunks

ALLOW, BLOCK = "allow", "block"
MAX_TRIE_BYTES = 16 << 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


class RuleMatch(NamedTuple):
    """A matching rule. Tuple order sets precedence: longest rule, then block over allow, then last alphabetically."""

    length: int
    blocks: bool
    rule: str


class RuleTrie:
    """A trie keyed by reversed host labels, then full path segments, with all edges in one dictionary.

    The part of a rule's path after the last slash matches as a segment prefix, so it is stored per node in `_endings`.
    """

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        self._children: dict[tuple[int, str], int] = {}
        self._endings: dict[int, dict[str, RuleMatch]] = {}
        self._longest_ending = 0
        for rule in rules:
            self._add(rule)

    def longest_match(self, host: str, path: str) -> RuleMatch | None:
        """Return the highest-precedence match for a lowercased host and a path, or None if no rule matches."""
        return max(self._matches(host, _path_segments(path)), default=None)

    def _add(self, rule: UrlRule) -> None:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.host
            or "/" in rule.host
            or rule.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"A rule needs 'allow' or 'block', a host, and no path or one from '/': {rule}"
            )
        host = rule.host.translate(_LOWER_CASE)
        *segments, ending = _path_segments(rule.path)
        node = 0
        for edge in (*reversed(host.split(".")), *segments):
            node = self._children.setdefault((node, edge), len(self._children) + 1)
        match = RuleMatch(
            len(host + rule.path), rule.verdict == BLOCK, host + rule.path
        )
        endings = self._endings.setdefault(node, {})
        endings[ending] = max(match, endings.get(ending, match))
        self._longest_ending = max(self._longest_ending, len(ending))

    def _matches(self, host: str, segments: list[str]) -> Iterator[RuleMatch]:
        host_node = 0
        for label in reversed(host.split(".")):
            if (host_node := self._children.get((host_node, label))) is None:
                return
            node = host_node
            for segment in segments:
                if endings := self._endings.get(node):
                    prefixes = (
                        segment[:size]
                        for size in range(
                            1, min(len(segment), self._longest_ending) + 1
                        )
                    )
                    yield from (
                        endings[prefix] for prefix in prefixes if prefix in endings
                    )
                if (node := self._children.get((node, segment))) is None:
                    break


def url_host(url: Column) -> Column:
    """Extract the host from the first '://' up to '/', '?' or '#', lowercasing A-Z. Any port or user name is kept."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to '?' or '#'."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame | Iterable[UrlRule],
    *,
    url: str = "url",
    default: str = ALLOW,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `verdict` to every row, without shuffling the pages.

    Block wins between rules of equal length. If no rule matches, `rule` is null and the verdict is `default`.
    A URL that is null or lacks '://' has an empty host and path and matches no rule. Duplicate rows are preserved.

    `rules` has the fields of `UrlRule`. Rules with a null verdict or host are ignored, and a null path counts as empty.
    A rule set larger than `max_trie_bytes` is broadcast in chunks, each requiring one pass over the pages.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        records = [rule._asdict() for rule in rules]
        rules = spark.createDataFrame(
            pa.Table.from_pylist(
                records, pa.schema(dict.fromkeys(UrlRule._fields, pa.string()))
            )
        )
    rules = (
        rules.select(*UrlRule._fields)
        .dropna(subset=["verdict", "host"])
        .fillna({"path": ""})
    )

    best_col = unique_column_name(pages, "best")
    match_col = unique_column_name(pages, "found")
    match_type = "struct<length: int, blocks: boolean, rule: string>"
    annotated = pages.withColumns(
        {
            "host": url_host(sanitize_text(url)),
            "path": url_path(sanitize_text(url)),
            best_col: lit(None).cast(match_type),
        }
    )
    for chunk_index, chunk in enumerate(collect_in_chunks(rules, max_trie_bytes)):
        trie = RuleTrie(UrlRule(**rule) for rule in chunk.to_pylist())
        annotated = _with_match(
            save(annotated) if chunk_index else annotated,
            trie,
            f"{match_col} {match_type}",
        )
        annotated = annotated.withColumn(best_col, greatest(best_col, match_col)).drop(
            match_col
        )
    verdict = (
        when(col(best_col).isNull(), default)
        .when(col(best_col)["blocks"], BLOCK)
        .otherwise(ALLOW)
    )
    return annotated.withColumns(
        {"rule": col(best_col)["rule"], "verdict": verdict}
    ).drop(best_col)


def _with_match(pages: DataFrame, trie: RuleTrie, field_ddl: str) -> DataFrame:
    shared_trie = share(pages.sparkSession, trie)

    def match_urls(urls: pa.Array) -> Columns:
        longest_match = shared_trie.value.longest_match
        return [
            [
                longest_match(*host_and_path.split("?"))
                for host_and_path in urls.to_pylist()
            ]
        ]

    return with_computed_columns(
        pages, concat_ws("?", "host", "path"), field_ddl, match_urls
    )


def _path_segments(path: str) -> list[str]:
    """Split a path into segments, prefixing each with a slash so it cannot collide with a host label."""
    return [f"/{segment}" for segment in path.split("/")]
