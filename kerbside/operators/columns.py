"""Column-level operators: choosing, deriving and splitting columns.

All of them are projections or filters, so none adds a shuffle, and Catalyst
collapses chains of them into one projection next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import numeric_text

#: Column families of the wide patient extract, by name prefix (the underscore is part of it).
FAMILY_PREFIXES = ("diag_", "imm_", "mbs_", "meas_", "med_")
#: Keys carried into every table split from the wide patient extract.
PATIENT_KEYS = ("patientid", "patientlinkid", "quartername")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed columns in the listed order.

    No list, an empty list, or a list holding one empty name keeps every column.
    """
    if not columns or (len(columns) == 1 and not columns[0]):
        return df
    return df.select(*[F.col(_quote(c)) for c in columns])


def reshape(df: DataFrame, derive: Mapping[str, Column] | None = None,
            rename: Mapping[str, str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Add computed columns at the end, rename columns and drop scratch columns.

    Dropping a name that is not present does nothing.
    """
    if derive:
        df = df.withColumns(dict(derive))
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    drop = list(drop)
    if drop:
        df = df.drop(*drop)
    return df


def family_of(name: str, prefixes: Sequence[str] = FAMILY_PREFIXES) -> str | None:
    """The family prefix a normalised column name starts with, if any."""
    for prefix in prefixes:
        if name.startswith(prefix):
            return prefix
    return None


def project_family(df: DataFrame, prefix: str, keys: Sequence[str] = PATIENT_KEYS) -> DataFrame:
    """The key columns (those present) and the columns of one family, in source order."""
    present = [k for k in keys if k in df.columns]
    members = [c for c in df.columns if c.startswith(prefix) and c not in keys]
    return df.select(*[F.col(_quote(c)) for c in present + members])


def project_master(df: DataFrame, prefixes: Sequence[str] = FAMILY_PREFIXES,
                   keys: Sequence[str] = PATIENT_KEYS) -> DataFrame:
    """The key columns (those present) and every column in no family, in source order."""
    present = [k for k in keys if k in df.columns]
    rest = [c for c in df.columns if c not in keys and family_of(c, prefixes) is None]
    return df.select(*[F.col(_quote(c)) for c in present + rest])


def split_families(df: DataFrame, prefixes: Sequence[str] = FAMILY_PREFIXES,
                   keys: Sequence[str] = PATIENT_KEYS) -> dict[str, DataFrame]:
    """The master table and one table per family, keyed ``"master"`` and by prefix.

    Every non-key column lands in exactly one output and the keys in all of
    them.  A family with no columns still gives a keys-only table.  Rows are
    neither filtered nor deduplicated, and no output shuffles.
    """
    out = {"master": project_master(df, prefixes, keys)}
    for prefix in prefixes:
        out[prefix] = project_family(df, prefix, keys)
    return out


def nonzero(value: Column, text: bool = False) -> Column:
    """True where an indicator value is set: not NULL and not 0.

    For text values the trimmed text must read as a number other than 0.
    Negative values count as set.
    """
    if text:
        number = numeric_text(value)
        return number.isNotNull() & (number != 0)
    return value.isNotNull() & (value != 0)


def filter_nonzero(df: DataFrame, value: str) -> DataFrame:
    """Keep rows whose indicator value is set (see :func:`nonzero`)."""
    is_text = dict(df.dtypes)[value] == "string"
    return df.where(nonzero(F.col(_quote(value)), text=is_text))


def drop_sparse_columns(df: DataFrame, min_non_null: int = 2, keep: Iterable[str] = PATIENT_KEYS) -> DataFrame:
    """Drop columns with fewer than ``min_non_null`` non-null values.

    One aggregation counts every column at once; only one number per column
    reaches the driver.  Columns in ``keep`` always stay.
    """
    keep = set(keep)
    candidates = [c for c in df.columns if c not in keep]
    if not candidates:
        return df
    counts = df.agg(*[F.count(F.col(_quote(c))).alias(f"c{i}") for i, c in enumerate(candidates)]).first()
    sparse = [c for i, c in enumerate(candidates) if counts[f"c{i}"] < min_non_null]
    return df.drop(*sparse) if sparse else df


def preview(df: DataFrame, n: int = 1, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    An ordered preview plans as a distributed top-k: each task keeps its best
    ``n`` rows and only those are merged.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)

