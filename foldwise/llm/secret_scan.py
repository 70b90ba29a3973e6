"""Secret scanning through an inverted index of trigrams.

Each rule's regular expression yields a Boolean query over trigrams that any
match must contain. Blocks of documents are indexed by the trigrams that some
query names; the postings are intersected, and only the documents that remain
are searched. A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.llm.common import texts

#: Most strings that a part of an expression is spelled out into.
MOST_STRINGS = 64


class Rule(NamedTuple):
    """A kind of secret: what to look for and the least length of a group (0: the whole match)."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: ``assign``, ``access`` and ``hex`` first; the rest are well-known key formats.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat_host", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)

Clause = frozenset[frozenset[str]]


def _strings(node) -> set[str] | None:
    """All strings that a part of an expression matches in lower case, or None if they are many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.AT:
        return {""}
    if kind is op.IN:
        found: set[str] = set()
        for what, char in value:
            if what is op.LITERAL:
                found.add(chr(char).lower())
            elif what is op.RANGE and char[1] - char[0] < MOST_STRINGS:
                found |= {chr(c).lower() for c in range(char[0], char[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        branches = [_joined(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is op.MAX_REPEAT and value[1] == 1 and (once := _joined(value[2])) is not None:
        return once | ({""} if value[0] == 0 else set())
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        if (more := _strings(node)) is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for a text with a match; a clause names sets of trigrams of which one is there whole."""
    clauses: list[Clause] = []

    def close(run: set[str]) -> None:
        if min(map(len, run)) >= 3:
            grams = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append(frozenset(x for x in grams if not any(y < x for y in grams)))

    def walk(nodes) -> None:
        run = {""}
        for node in nodes:
            found = _strings(node)
            if found is not None and len(run) * len(found) <= MOST_STRINGS:
                run = {a + b for a, b in product(run, found)}
                continue
            close(run)
            run = found or {""}
            if found is None and node[0] is op.SUBPATTERN:
                walk(node[1][-1])
            elif found is None and node[0] is op.MAX_REPEAT and node[1][0] > 0:
                walk(node[1][2])
        close(run)

    walk(_parser.parse(pattern))
    return clauses


class SecretScanner:
    """Scans blocks of texts with a list of rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
        self.trigrams = {gram for _, _, query in self.rules for clause in query for grams in clause for gram in grams}

    def index(self, block: list[str]) -> dict[str, np.ndarray]:
        """Postings of the block: for each trigram, which texts hold it in either case."""
        lowered = [text.lower() for text in block]
        return {gram: np.fromiter((gram in text for text in lowered), bool, len(block)) for gram in self.trigrams}

    def scan(self, block: list[str]) -> list[list[dict]]:
        """Findings of each text by start, then in the order of the rules."""
        postings, found = self.index(block), [[] for _ in block]
        for order, (rule, pattern, query) in enumerate(self.rules):
            candidates = np.ones(len(block), bool)
            for clause in query:
                candidates &= np.any([np.all([postings[gram] for gram in grams], axis=0) for grams in clause], axis=0)
            for i in np.flatnonzero(candidates).tolist():
                for match in pattern.finditer(block[i]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.least:
                        found[i].append((match.start(), order, match.end()))
        return [[{"kind": self.rules[order][0].kind, "start": start, "end": end}
                 for start, order, end in sorted(spans)] for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end in code points) of each row, without a shuffle.

    Matches of a rule don't overlap; the leftmost counts, and one that is too
    short is dropped without another try. Whole texts are scanned. Repeated rows
    and null ids stay; a null or empty text has no findings.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            findings = scanner.scan(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(findings, kind)], ["doc_id", "findings"])

    source = texts(docs)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(scanned, f"doc_id {kind}, findings array<struct<kind:string,start:bigint,end:bigint>>")
