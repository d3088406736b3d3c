"""Character spans of several kinds in a text: ordering, digests and shared scan helpers."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    start: int
    kind: str
    end: int


class Rule(NamedTuple):
    """A kind of span: leftmost non-overlapping matches, kept where ``holds`` says so."""

    kind: str
    pattern: regex.Pattern
    holds: Callable[[regex.Match], bool]


def matches(rules: Iterable[Rule], text: str) -> Iterator[Span]:
    for rule in rules:
        for match in rule.pattern.finditer(text):
            if rule.holds(match):
                yield Span(match.start(), rule.kind, match.end())


def joined(spans: Iterable[Span], kinds: dict[str, int]) -> str:
    """``kind:start:end`` of each span, by start and then in the order of ``kinds``."""
    order = sorted(spans, key=lambda s: (s.start, kinds[s.kind], s.end))
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in order)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
