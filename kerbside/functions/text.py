"""Text helpers: label splitting, site keys, numeric text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator between the primary and secondary part of an observation task.
TASK_SEPARATOR = "|"
#: Person id given to unlinked walk-in records.
UNLINKED_PERSON_ID = 999

# Plain decimal number, optionally signed, with optional fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_levels(c: Column | str, sep: str = TASK_SEPARATOR, levels: int = 2) -> list[Column]:
    """Parts 0 .. levels-1 of a label split on a literal separator.

    A missing part is NULL and an empty part is an empty string; parts after
    the last level are dropped.  ``F.get`` is used because ``getItem`` raises
    on a short array under ANSI mode.
    """
    parts = F.split(_col(c), re.escape(sep))
    return [F.get(parts, i) for i in range(levels)]


def site_key(c: Column | str) -> Column:
    """Site name trimmed of spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def canonical_label(c: Column | str) -> Column:
    """A label lower-cased with all white space removed, to spot spelling variants."""
    return F.lower(F.regexp_replace(_col(c), r"\s", ""))


def strip_space(c: Column | str) -> Column:
    """Text without leading or trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def numeric_text(c: Column | str) -> Column:
    """The number a text value reads as after trimming, else NULL.

    Only plain decimal notation counts; ``N/A``, ``yes`` and empty text give NULL.
    """
    t = strip_space(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def is_linked(c: Column | str) -> Column:
    """True for a person id that is present and not the unlinked placeholder."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(UNLINKED_PERSON_ID))
