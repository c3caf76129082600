"""URL allow and block lists, matched by a trie over host labels and path segments.

A rule is a host with a path prefix, such as ``example.org/es/``.  It fits its
host and all subdomains where the URL's path starts with the rule's path.  Of
several fitting rules the one with the longest host wins, then the one with
the longest path; if the same rule is both allowed and blocked, block wins.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rules in one broadcast trie; a longer list is matched by several tries in turn.
MAX_TRIE_RULES = 500_000

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_TAILS, _LONGEST = 0, 1  # keys of a node beside its host labels and path segments


def split_url(url: str | None) -> tuple[str, str]:
    """Host (lower case) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    rest = rest.partition("#")[0].partition("?")[0] if found else ""
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """A trie of ``(verdict, "host/path")`` rules.

    Reversed host labels lead from node to node, then ``/segment`` keys lead
    along the path.  The last, possibly incomplete, segment of a rule's path
    is kept in the node before it.
    """
    root: dict = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.setdefault(label, {})
        *whole, tail = (slash + path).split("/")
        for segment in whole:
            node = node.setdefault("/" + segment, {})
        tails = node.setdefault(_TAILS, {})
        if tails.get(tail, ("allow",))[0] != "block":
            tails[tail] = (verdict, rule)
        node[_LONGEST] = max(len(tail), node.get(_LONGEST, 0))
    return root


def find_rule(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits, as ``(verdict, rule)``."""
    best, node, segments = None, trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        best = _along_path(node, segments) or best
    return best


def _along_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
    best = None
    for i, segment in enumerate(segments):
        tails = node.get(_TAILS, {})
        for n in range(min(len(segment), node.get(_LONGEST, -1)), -1, -1):
            if segment[:n] in tails:
                best = tails[segment[:n]]
                break
        node = node.get("/" + segment)
        if node is None or i == len(segments) - 1:
            break
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` are ``("allow" | "block", "host/path")``.  A URL that no rule fits
    gets a null rule and the ``default`` verdict, as do null and malformed URLs.
    Columns of those four names are replaced; repeated rows stay.
    """
    rest = iter(rules)
    tries = [build_trie(part) for part in iter(lambda: list(islice(rest, MAX_TRIE_RULES)), [])] or [{}]
    context = pages.sparkSession.sparkContext
    address = F.col(url).cast("string")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, address.alias("_url"), F.lit(None).cast(_FOUND).alias("_found"))
    for trie in tries:
        judged = judged.withColumn("_found", _matcher(context.broadcast(trie))("_url", "_found"))
    return judged.select(*kept, "_found.host", "_found.path", "_found.rule",
                         F.coalesce("_found.verdict", F.lit(default)).alias("verdict"))


_FOUND = "struct<host:string,path:string,rule:string,verdict:string>"


def _rank(found: dict) -> tuple[int, int, bool]:
    host, _, path = (found["rule"] or "").partition("/")
    return (len(host), len(path), found["verdict"] == "block")


def _matcher(trie):
    """A column function that keeps the longer of the rule found before and this trie's."""
    kind = pa.struct([(k, pa.string()) for k in ("host", "path", "rule", "verdict")])

    @F.arrow_udf(_FOUND)
    def match(urls: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for url, old in zip(urls.to_pylist(), before.to_pylist()):
            host, path = split_url(url)
            verdict, rule = find_rule(trie.value, host, path) or (None, None)
            found = {"host": host, "path": path, "rule": rule, "verdict": verdict}
            out.append(max(found, old, key=_rank) if old else found)
        return pa.array(out, kind)

    return match
