"""CSV exports: reading with declared or inferred types, and writing a CSV folder.

Spark infers clock text such as ``00:03:33.757`` as a timestamp on today's
date, and a number with leading zeros as a plain number.  Declared types avoid
both.  Without them, ``keep_text`` names columns that must stay text: the schema
is inferred, those fields are overridden to string, and the file is read again
with that schema.

Quoted fields may hold commas, quotes and line breaks.  Spark reads a file with
line breaks in fields in one task, and any other file in as many as its size
calls for, so the lines are looked through first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.headers import normalize_name

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}


def fields_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a field may hold a line break: then some line has an odd number of quotes.

    Quotes inside fields are doubled, so a line with whole fields has an even number.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def empty_to_null(df: DataFrame) -> DataFrame:
    """Empty text becomes null: a CSV file doesn't tell one from the other, quoted or not."""
    columns = [(f, F.col("`" + f.name.replace("`", "``") + "`")) for f in df.schema.fields]
    return df.select(*(F.when(c != "", c).alias(f.name) if f.dataType == T.StringType() else c for f, c in columns))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             keep_text: Iterable[str] = (), types: Mapping[str, str] | None = None,
             multi_line: bool | None = None) -> DataFrame:
    """Read a CSV file or folder with a header.

    With ``schema`` or ``types`` no inference pass runs.  ``types`` gives types
    by normalised header name, and all other columns are text; an empty field is
    then null, quoted or not.  A field that doesn't read as its declared type is
    null too.  Otherwise types are inferred, and the columns in ``keep_text``
    (raw or normalised header names) are read as string.

    ``multi_line`` says whether fields may hold line breaks; by default the
    lines tell (see :func:`fields_span_lines`).
    """
    if multi_line is None:
        multi_line = fields_span_lines(spark, path)
    reader = spark.read.options(**READ_OPTIONS, multiLine=multi_line)
    if schema is not None:
        return reader.schema(schema).csv(path)
    if types is not None:
        names = reader.csv(path).columns
        declared = T.StructType([T.StructField(n, T.DataType.fromDDL(types.get(normalize_name(n), "string"))) for n in names])
        return empty_to_null(reader.schema(declared).csv(path))
    inferred = reader.option("inferSchema", "true").csv(path).schema
    keep = {normalize_name(n) for n in keep_text}
    fields = [T.StructField(f.name, T.StringType(), True) if normalize_name(f.name) in keep else f for f in inferred.fields]
    return reader.schema(T.StructType(fields)).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header line, one part file per partition.

    Leading and trailing spaces are written as they are, and every text field
    that needs it is quoted, so the file reads back unchanged.
    """
    (df.write.mode(mode)
       .option("header", "true")
       .option("quote", '"')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
