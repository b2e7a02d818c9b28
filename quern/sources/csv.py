"""Reading delimited text with a header.

Types are inferred from the values unless a schema is given (inference costs
a full pass over the files, so production jobs should pass ``schema``).
Empty fields read as NULL.  Paths need no extension: a folder or a file
without ``.csv`` reads the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quern.operators.ordering import file_order_positions


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None,
             sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Headered CSV with inferred (or declared) column types; empty fields are NULL.

    ``multi_line`` reads quoted values that hold line breaks.  Each file is then read by
    one task, so large inputs should come as many files.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("nullValue", "") \
        .option("multiLine", multi_line)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path if isinstance(path, str) else list(path))


def read_csv_columns(spark: SparkSession, path: str, columns: Sequence[str],
                     schema: T.StructType | str | None = None) -> DataFrame:
    """Only the chosen columns; a single column is a series."""
    return read_csv(spark, path, schema).select(*columns)


def read_csv_keyed(spark: SparkSession, path: str, label: str, value: str,
                   schema: T.StructType | str | None = None) -> DataFrame:
    """A labelled series ``(pos, label, value)`` in file order, one column as the label."""
    df = read_csv(spark, path, schema).select(label, value)
    return file_order_positions(df).selectExpr("pos", f"`{label}` AS label", f"`{value}` AS value")


# A field: quoted (two quotes inside mean one) with what follows it, never closed, or plain.
_FIELD = re.compile(r'"((?:[^"]+|"")*+)"([^,\n]*)|(".*)|([^,\n]*)', re.DOTALL)


def csv_records(text: str) -> Iterator[tuple[list[str | None], str | None]]:
    """Fields and fault (None if sound) of each record; empty fields are None, blank lines no records."""
    at = 0
    while at < len(text):
        start, fields, fault = at, [], None
        while True:
            found = _FIELD.match(text, at)
            quoted, after, unclosed, plain = found.groups()
            if unclosed is not None:
                fault = "quoted field stays open"
            elif after:
                fault = fault or "text after a quoted field"
            fields.append((quoted.replace('""', '"') if quoted is not None else unclosed or plain) or None)
            at = found.end() + 1
            if text[at - 1:at] != ",":
                break
        if text[start:at].strip():
            yield fields, fault


def split_csv_texts(files: DataFrame, key: str, content: str, header: Sequence[str]) -> DataFrame:
    """Records of CSV files that are held as text, one file per row: ``key``, ``fields``, ``fault``.

    Files with another header, and missing texts, give no rows.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch[key], batch[content], strict=True):
                records = csv_records(text or "")
                if next(records, ([], None))[0] == list(header):
                    rows = list(records)
                    yield pd.DataFrame({key: [name] * len(rows), "fields": [r[0] for r in rows],
                                        "fault": pd.Series([r[1] for r in rows], dtype=object)})

    kind = files.schema[key].dataType.simpleString()
    return files.select(key, content).mapInPandas(split, f"`{key}` {kind}, fields array<string>, fault string")


def csv_text_columns(files: DataFrame, key: str, content: str, header: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Chosen columns of CSV files that are held as text: ``key``, ``pos`` and the columns, as text.

    ``pos`` counts a file's records from 0 in file order.  Records whose fields cannot be told
    apart, or are too few or too many, are left out; values of other columns do not matter.
    """
    places = [list(header).index(name) for name in columns]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch[key], batch[content], strict=True):
                records = csv_records(text or "")
                if next(records, ([], None))[0] == list(header):
                    rows = [[fields[i] for i in places] for fields, fault in records if fault is None and len(fields) == len(header)]
                    yield pd.DataFrame(rows, columns=list(columns), dtype=object).assign(**{key: name, "pos": range(len(rows))})

    kind = files.schema[key].dataType.simpleString()
    return files.select(key, content).mapInPandas(
        read, f"`{key}` {kind}, pos long, " + ", ".join(f"`{name}` string" for name in columns))
