"""Header normalisation.

Exports carry headers such as ``Start Time`` or ``Hospital Admits (12m)``.
The rule is: lower-case the name, then replace every character outside ASCII
``a-z`` and ``0-9`` with one underscore.  Runs are not collapsed and ends are
not trimmed, so ``Wait (min)`` becomes ``wait__min_``.  The rule is
idempotent.  Two headers that normalise alike are an error naming both.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_NON_ALNUM = re.compile(r"[^a-z0-9]")


def normalize_name(name: str) -> str:
    """Normalise one header by the rule above."""
    return _NON_ALNUM.sub("_", name.lower())


class HeaderCollisionError(ValueError):
    """Two source headers normalise to the same name."""


def normalized_names(names: list[str]) -> list[str]:
    """Normalise a header list, raising when two headers collide."""
    seen: dict[str, str] = {}
    out = []
    for raw in names:
        norm = normalize_name(raw)
        if norm in seen:
            raise HeaderCollisionError(
                f"headers {seen[norm]!r} and {raw!r} both normalise to {norm!r}"
            )
        seen[norm] = raw
        out.append(norm)
    return out


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by the header rule in one projection."""
    names = normalized_names(df.columns)
    if names == df.columns:
        return df
    return df.toDF(*names)


def header_map_rows(names: list[str]) -> list[tuple[int, str, str, bool]]:
    """(position, raw, normalised, collides) for every header of one table."""
    norms = [normalize_name(n) for n in names]
    counts: dict[str, int] = {}
    for n in norms:
        counts[n] = counts.get(n, 0) + 1
    return [(i, raw, norm, counts[norm] > 1) for i, (raw, norm) in enumerate(zip(names, norms))]
