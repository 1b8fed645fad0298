"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text: str) -> str:
    return text.encode().lower().decode()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    tokens = words(lower(text))
    return {
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_regex, text, re.IGNORECASE | re.ASCII)
    spans = [
        *(("assign", *m.span()) for m in assignments if len(m[2]) >= 12),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 16
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str) -> tuple[int, int, int, int, int, bool]:
    tokens = words(text)
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    lines = [line for line in text.split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(tokens) < 10 or 100 * len(repeated_indices) > 20 * len(tokens),
    )
