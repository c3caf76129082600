"""Secret scanning: known shapes of credentials, and random strings found by token efficiency.

A BPE vocabulary writes ordinary words with few tokens, but needs a token for
every one or two characters of a random string.  A string of key characters with a
low number of characters per token is therefore reported, unless it is a digest
or an identifier of a known form, which are random but not secret.  The parts of
paths and longer names are tested by themselves, so that ordinary words around
a random string don't hide it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tokens import encoder, vocabulary_path

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ASSIGNED = 12

#: Shortest string for the token test, and runs of key characters that can hold one.
SHORTEST = 16
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_PART = re.compile(r"[A-Za-z0-9+]+")
#: Parts below this length say little about whether a string is random.
_SHORT_PART = 4
#: Fewest characters per token of a run that is not reported.
MIN_CHARS_PER_TOKEN = 2.0
#: MD5, SHA-1, SHA-2 digests in hexadecimal, with an optional name before them; UUIDs; dates and plain numbers.
_KNOWN = re.compile(r"(?:md5|sha1|sha256|sha384|sha512)?[-=_]?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
                    r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})"
                    r"|sha(?:256|384|512)-[A-Za-z0-9+/]{43,86}={0,2}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                    r"|[0-9-]{8,10}T[0-9]{4,9}Z?|[0-9+/_=-]+")
#: Known forms that contain separators, inside a longer run.
_KNOWN_INSIDE = re.compile(r"(?<![A-Za-z0-9+])(?:sha(?:256|384|512)-[A-Za-z0-9+/]{43,86}={0,2}"
                           r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9+])")
#: Ordered letters and digits, as in the alphabets of encodings.
_ORDERED = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ+"


def _random_strings(run: str, count_tokens) -> list[tuple[int, int]]:
    """Places of the random strings in a run of key characters."""

    def is_random(start: int, end: int) -> bool:
        string = run[start:end]
        return (end - start >= SHORTEST and not _KNOWN.fullmatch(string) and string not in _ORDERED
                and end - start < MIN_CHARS_PER_TOKEN * count_tokens(string))

    # A key can contain separators itself, so neighbouring parts that look random are tested together.
    groups, group, between = [], [], []
    for m in _PART.finditer(run):
        part = m.span()
        if len(m[0]) < _SHORT_PART:
            between.append(part)
        elif len(m[0]) < MIN_CHARS_PER_TOKEN * count_tokens(m[0]):
            group += [*(between if group else []), part]
            between = []
        else:
            groups.append(group)
            group, between = [], []
    found = []
    for group in filter(None, [*groups, group]):
        start, end = group[0][0], group[-1][1]
        if sum(b - a for a, b in group) >= 0.8 * (end - start) and is_random(start, end):
            found.append((start, end))
        elif not _KNOWN.fullmatch(run[start:end]):
            found += [part for part in group if is_random(*part)]
    if not found and len(run) >= 20 and re.search("[0-9]", run) and is_random(0, len(run)):
        found.append((0, len(run)))
    return found


def find_secrets(text: str, count_tokens) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all spans, by start and then by kind."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= _ASSIGNED]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    shaped = sorted((start, end) for start, end, _ in spans)
    following = covered = 0
    for m in _RUN.finditer(text):
        taken, reached = [], covered  # a span can begin before the run
        while following < len(shaped) and shaped[following][0] < m.end():
            taken.append(shaped[following])
            covered = max(covered, shaped[following][1])
            following += 1
        taken += [(m.start() + known.start(), m.start() + known.end()) for known in _KNOWN_INSIDE.finditer(m[0])]
        done = max(m.start(), reached)
        for start, end in [*sorted(taken), (m.end(), m.end())]:
            if start - done >= SHORTEST:
                spans += [(done + a, done + b, "random") for a, b in _random_strings(text[done:start], count_tokens)]
            done = max(done, end)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, text: str = "text", vocabulary: str | None = None, into: str = "secrets") -> DataFrame:
    """Add the spans found in each whole text: ``array<struct<start, end, kind>>`` in code points.

    Null and empty texts have no spans.  Rows, repeated ones too, and other
    columns stay as they are; a column named like ``into`` is replaced.
    """
    vocabulary = vocabulary or vocabulary_path()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def scan(texts: pa.Array) -> pa.Array:
        count = encoder(vocabulary).count
        return pa.array(([dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py() or "", count)]
                         for t in texts), kind)

    return docs.withColumn(into, scan(F.col(text).cast("string")))


def redact_secrets(docs: DataFrame, text: str = "text", vocabulary: str | None = None, mark: str = "[SECRET]") -> DataFrame:
    """Replace every span by ``mark``; overlapping spans become one mark.

    Null texts stay null, and texts without a secret are not changed.
    """
    vocabulary = vocabulary or vocabulary_path()

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        count = encoder(vocabulary).count
        return pa.array((_without(t.as_py(), count, mark) for t in texts), pa.string())

    return docs.withColumn(text, redact(F.col(text).cast("string")))


def _without(text: str | None, count_tokens, mark: str) -> str | None:
    parts, done = [], 0
    for start, end, _ in find_secrets(text or "", count_tokens):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Per document: numbers of spans by shape, a digest of the shaped spans, and all spans as text."""
    found = scan_secrets(docs.select(doc_id, text), text, vocabulary).select(doc_id, "secrets")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    shaped = F.filter("secrets", lambda s: s.kind != "random")
    return found.select(doc_id, of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"),
                        of_kind("hex").alias("n_hex"), F.sha2(joined(shaped), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
