"""URL allowlists and blocklists, matched with a trie of reversed host labels and path segments.

The rule ``example.net/en/`` is stored under ``net``, ``example``, then its path segments. Traversing
a URL's host visits the rules of all its parent domains, and traversing its path from each of those
finds every rule that is a path prefix. The lookup cost per URL is independent of the list size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.text import column
from casebook.llm.workers import prepare_workers
from casebook.operators.joins import Lookup, join_lookups
from casebook.sources.scratch import pin
from casebook.sources.tables import create_literal_df

ALLOW = "allow"
BLOCK = "block"
# Broadcast threshold for the total size of the rule text: roughly 200,000 rules.
MAX_BROADCAST_BYTES = 4 * 1024**2

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


@dataclass(slots=True)
class _TrieNode:
    """Trie node with ``rules`` keyed by the text after their last slash. Only path keys end in ``/``."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    rules: dict[str, tuple] = field(default_factory=dict)


class RuleTrie:
    """Trie of ``(host, path, match)`` rows, serialised as a list and built lazily on each worker."""

    def __init__(self, rules: Iterable[tuple[str, str, tuple]]):
        self._rules = [(host, path, tuple(match)) for host, path, match in rules]

    @cached_property
    def _root(self) -> _TrieNode:
        root = _TrieNode()
        for host, path, match in self._rules:
            node, (*segments, last_segment) = root, path.split("/")
            for key in [
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ]:
                node = node.children.setdefault(key, _TrieNode())
            node.rules[last_segment] = match
        return root

    def matches(self, host: str, path: str) -> Iterator[tuple]:
        """Yield the ``match`` of every rule that applies to this host and path."""
        domain_node = self._root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            if (node := (domain_node := domain_node.children.get(label))) is None:
                return
            for segment in segments:
                yield from (
                    match
                    for prefix, match in node.rules.items()
                    if segment.startswith(prefix)
                )
                if (node := node.children.get(f"{segment}/")) is None:
                    break


def build_rule_table(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """A table of ``(rule, verdict)`` from rules such as ``example.net`` or ``example.net/en/``."""
    rows = [*((rule, ALLOW) for rule in allow), *((rule, BLOCK) for rule in block)]
    return create_literal_df(spark, rows, "rule string, verdict string")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``host`` and ``path``. The greatest ``match`` struct takes precedence."""
    rule, verdict = F.col("rule"), F.col("verdict")
    error_message = F.format_string(
        "The rule %s has the verdict %s, not allow or block", rule, verdict
    )
    valid_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error(error_message)
    )
    host = _ascii_lower(F.substring_index(rule, "/", 1))
    path = F.substr(rule, F.length(host) + 1)
    precedence = F.length(rule).alias("length"), F.length(host).alias("host_length")
    match = F.struct(
        *precedence, F.concat(host, path).alias("rule"), valid_verdict.alias("verdict")
    )
    grouped = rules.filter(rule != "").groupBy(host.alias("host"), path.alias("path"))
    return grouped.agg(F.max(match).alias("match"))


def _match_by_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    prepare_workers(urls.sparkSession)
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(RuleTrie(rules.collect()))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches_per_url = map(
            broadcast_trie.value.matches, hosts.to_pylist(), paths.to_pylist()
        )
        return pa.array(
            [max(matches, default=(None, None))[-2:] for matches in matches_per_url],
            _MATCH_TYPE,
        )

    return urls.withColumn(
        "match", find_longest_match.asNondeterministic()("host", "path")
    )


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match by joining each distinct URL to the rules on its parent domains and path prefixes."""
    host, path, rules = F.col("host"), F.col("path"), pin(rules)

    def explode_ancestors(text: Column, separator: str, direction: int) -> Column:
        n_parts = F.size(F.split(text, f"[{separator}]"))
        max_rule_depth = rules.agg(F.max(n_parts)).first()[0] or 0
        depths = F.sequence(F.lit(0), F.least(n_parts, F.lit(max_rule_depth)))
        take_parts = partial(F.call_function, "substring_index", text, F.lit(separator))
        return F.explode(
            F.array_distinct(
                F.transform(depths, lambda depth: take_parts(direction * depth))
            )
        )

    rule_nodes_df = rules.select(
        F.concat(host, F.regexp_replace(path, r"/[^/]*+\z", "")).alias("node"),
        host.alias("rule_host"),
        path.alias("rule_path"),
        "match",
    )
    url_nodes_df = (
        pin(urls.select(path, host).distinct())
        .withColumn("domain", explode_ancestors(host, ".", -1))
        .withColumn("folder", explode_ancestors(path, "/", 1))
        .select(
            F.struct(host, path).alias("url"),
            F.concat("domain", "folder").alias("node"),
        )
    )
    host_matches = F.concat(F.lit("."), "url.host").endswith(
        F.concat(F.lit("."), "rule_host")
    )
    matched_df = join_lookups(
        url_nodes_df, Lookup(rule_nodes_df, ["node"], unique=False)
    ).filter(host_matches & F.col("url.path").startswith(F.col("rule_path")))
    best_match_df = matched_df.groupBy("url.host", "url.path").agg(
        F.max("match").alias("match")
    )
    return join_lookups(urls, Lookup(pin(best_match_df), ["host", "path"]))


def with_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. ``bare_hosts`` also strips user
    info, the port and a trailing dot, which could otherwise bypass a rule. The path ends at ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's. The longest
    rule wins, with ties broken by the longer host and then by block over allow. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Null and empty rules are ignored. A rule list
    larger than ``max_broadcast_bytes`` is matched with a join instead, giving the same result.
    """
    url = F.make_valid_utf8(F.coalesce(column(url_column).cast("string"), F.lit("")))
    host = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    if bare_hosts:
        host = F.regexp_replace(host, r"(?s)\A.*@|\.?(?::[0-9]*+)?\z", "")
    passthrough_columns = pages.drop("host", "path", "rule", "verdict").columns
    # Alias the input columns by position to avoid name collisions with the intermediate columns.
    aliased_columns = (
        column(name).alias(f"_{i}") for i, name in enumerate(passthrough_columns)
    )
    urls = pages.select(path.alias("path"), host.alias("host"), *aliased_columns)
    rule_bytes = rules.agg(F.sum(F.octet_length("rule"))).first()[0] or 0
    match_fn = _match_by_trie if rule_bytes <= max_broadcast_bytes else _match_by_join
    return match_fn(urls, _rank_rules(rules)).select(
        *(F.col(f"_{i}").alias(name) for i, name in enumerate(passthrough_columns)),
        "host",
        "path",
        "match.rule",
        F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
    )
