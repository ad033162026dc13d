"""Turn text lines into tables: delimited fields, typed fields, JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.parsing import parse_whole_number
from tripflow.functions.text import split_pieces, strip_whitespace


def lines_to_typed_table(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """``name, age`` lines to ``(name string, age bigint)``.

    name is the first piece exactly as written; age is the second piece as a
    whole number after stripping spaces and tabs, null when missing or not a
    plain whole number.  Later pieces are ignored.
    """
    pieces = split_pieces(F.col(value), sep)
    return lines.select(
        F.get(pieces, 0).alias("name"),
        parse_whole_number(F.get(pieces, 1)).alias("age"),
    )


def lines_to_dynamic_table(lines: DataFrame, names: str = "name age", value: str = "value", sep: str = ",") -> DataFrame:
    """Delimited lines to string columns named at run time.

    ``names`` is a space-separated list.  Column i takes piece i; the first
    keeps its text exactly, later ones are stripped of spaces and tabs.  A
    missing piece is null; extra pieces are dropped.
    """
    fields = names.split()
    pieces = split_pieces(F.col(value), sep)
    cols: list[Column] = []
    for i, name in enumerate(fields):
        piece = F.get(pieces, i)
        cols.append((piece if i == 0 else strip_whitespace(piece)).alias(name))
    return lines.select(*cols)


PROFILE_SCHEMA = "name string, address struct<city:string,state:string>"

_CORRUPT = "_corrupt_record"


def parse_json_strings(lines: DataFrame, schema: str = PROFILE_SCHEMA, value: str = "value") -> DataFrame:
    """Parse one JSON object per row into the columns of ``schema``.

    Field order and white space do not matter and unknown fields are ignored; a
    field of another type than declared is null.  Text that is not one valid
    JSON object (a line cut short, single quotes, text after the object) gives
    nulls in every column and never fails the job.
    """
    fields = [f.name for f in StructType.fromDDL(schema).fields]
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    marked = strict | {"columnNameOfCorruptRecord": _CORRUPT}
    # Without fields of its own, this reading fails for bad syntax only, never for a type.
    syntax = F.from_json(F.col(value), f"{_CORRUPT} string", marked)[_CORRUPT]
    # The parser stops after the first value, so text after it (``{...} junk``)
    # is caught by reading the whole line as the only element of an array.
    whole = F.json_array_length(F.concat(F.lit("["), F.col(value), F.lit("]"))) == F.lit(1)
    record = lines.select(F.from_json(F.col(value), schema, strict).alias("_record"), (syntax.isNull() & F.coalesce(whole, F.lit(False))).alias("_ok"))
    ok = F.col("_ok")
    return record.select(*[F.when(ok, F.col(f"_record.{name}")).alias(name) for name in fields])
