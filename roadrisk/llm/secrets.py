"""Secrets in documents, found through a trigram inverted index.

From each rule's regular expression a Boolean query is derived: trigrams that
every match must contain. Each batch of documents is a segment of the index
with postings of the trigrams that the queries use; a rule runs only over the
documents that its query selects. A rule without mandatory trigrams scans every
document of the segment. Nothing is shuffled."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

#: Most strings that a part of a pattern may stand for before it counts as "anything".
_MOST_STRINGS = 64

Query = frozenset  # of alternatives, each a frozenset of trigrams that must all occur


def _choices(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern can match, in lower case; None if too many."""
    kind, value = node
    if kind is sre.LITERAL:
        return {chr(value).lower()}
    if kind is sre.IN:
        if all(k is sre.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        return None
    if kind is sre.SUBPATTERN:
        return _joined(value[-1])
    if kind is sre.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] == 1:
        own = _joined(value[2])
        return None if own is None else own | ({""} if value[0] == 0 else set())
    return None


def _joined(nodes: list[tuple]) -> set[str] | None:
    strings = {""}
    for node in nodes:
        more = _choices(node)
        if more is None or len(strings) * len(more) > _MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def trigram_query(pattern: str) -> Query:
    """The alternatives of trigrams, one of which every match contains whole;
    empty if no trigram is mandatory. Letters count in lower case."""
    runs, strings = [], {""}
    for node in [*sre_parser.parse(pattern), None]:
        more = None if node is None else _choices(node)
        if more is not None and len(strings) * len(more) <= _MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
            continue
        runs.append(strings)
        strings = more or {""}
    runs.append(strings)
    queries = [frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run) for run in runs]
    usable = [q for q in queries if all(q)]
    return max(usable, key=lambda q: min(map(len, q)), default=frozenset())


class _Index:
    """Postings of some trigrams over one batch of texts."""

    def __init__(self, texts: list[str], trigrams: list[str]):
        codes = np.array([int.from_bytes(t.encode(), "big") for t in trigrams], dtype=np.int64)
        wanted = np.zeros(1 << 24, dtype=bool)
        wanted[codes] = True
        found: dict[int, list[int]] = {int(c): [] for c in codes}
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        for row, text in enumerate(texts):
            b = lower[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)].astype(np.int32)
            if len(b) > 2:
                here = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
                for code in np.unique(here[wanted[here]]):
                    found[int(code)].append(row)
        self.postings = {t: np.array(found[int(c)], dtype=np.int64) for t, c in zip(trigrams, codes, strict=True)}
        self.every = np.arange(len(texts))

    def rows(self, query: Query) -> np.ndarray:
        """Rows that hold all trigrams of an alternative; every row if there is none."""
        out = [] if query else [self.every]
        for alternative in query:
            rows = self.every
            for trigram in sorted(alternative, key=lambda t: len(self.postings[t])):
                rows = np.intersect1d(rows, self.postings[trigram], assume_unique=True)
            out.append(rows)
        return np.unique(np.concatenate(out))


SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, spans_col: str = "secrets") -> DataFrame:
    """Every row with its secrets: kind, start and end (exclusive) in code
    points, ordered by start and then as the rules are. Matches of one rule do
    not overlap. A null or empty text has none; a column that bears the name of
    ``spans_col`` is replaced."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for alternative in query for t in alternative})

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        for batch in batches:
            texts = [t or "" for t in batch]
            index = _Index(texts, trigrams)
            out: list[list[tuple]] = [[] for _ in texts]
            for order, (rule, pattern, query) in enumerate(zip(rules, compiled, queries, strict=True)):
                for row in index.rows(query):
                    out[row] += [
                        (m.start(), order, m.end()) for m in pattern.finditer(texts[row]) if len(m[rule.group]) >= rule.least
                    ]
            yield pd.Series([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(found)] for found in out])

    return docs.withColumn(spans_col, spans(F.col(text_col)))


def redact(text_col: str = "text", spans_col: str = "secrets"):
    """The text with each stretch covered by secrets replaced by ``[SECRET]``."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans, strict=True):
            if text is not None and len(found):
                parts, at = [], 0
                for span in found:
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], "[SECRET]"]
                    at = max(at, span["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    return redacted(F.col(text_col), F.col(spans_col))
