"""Helpers for deriving column names from data values."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import count

MAX_SLUG_LENGTH = 40


def slug(level: str) -> str:
    """Convert a category level to a short lowercase slug that is safe in a column name."""
    return (
        re.sub(r"[^a-z0-9]+", "_", level.lower())[:MAX_SLUG_LENGTH].strip("_")
        or "blank"
    )


def make_unique_names(candidates: Iterable[str]) -> list[str]:
    """Suffix duplicate names with ``_2``, ``_3`` and so on, preserving order."""
    names = list(candidates)
    reserved, seen = set(names), set()
    for i, name in enumerate(names):
        if name in seen:
            names[i] = next(
                f"{name}_{n}" for n in count(2) if f"{name}_{n}" not in reserved
            )
            reserved.add(names[i])
        seen.add(name)
    return names
