"""Strict parsers for CSV lines and typed JSON items stored in a string column.

``from_csv`` and ``from_json`` are permissive: they pad short lines, accept stray quotes and ignore
trailing content after a JSON value. Reporting why a line is malformed requires stricter parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    from_json,
    json_array_length,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, IntegralType

# One RFC 4180 field. Possessive quantifiers keep matching linear on very long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_line(line: Column, num_fields: int) -> Column:
    """Split a line, keeping quotes; null unless it has exactly ``num_fields`` valid fields."""
    well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(
        well_formed, when(line.contains('"'), fields).otherwise(split(line, ","))
    )


def unquote(field: Column) -> Column:
    """Unquote a well-formed CSV field. Empty fields, quoted or not, become null."""
    inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), inner)
        .otherwise(field)
    )


def format_csv_line(fields: Column) -> Column:
    """Format a string array as a CSV line; nulls become empty fields, empty strings are quoted."""

    def format_field(text: Column) -> Column:
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text)

    return array_join(transform(fields, format_field), ",", "")


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast strictly: integers need ``[+-]digits``, booleans true/false, dates ``yyyy-MM-dd``."""
    if isinstance(data_type, IntegralType):
        text = when(text.rlike(r"\A[+-]?\d+\z"), text)
    elif isinstance(data_type, BooleanType):
        text = when(text.rlike(r"(?i)\A(?:true|false)\z"), text)
    elif isinstance(data_type, DateType):
        text = when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text)
    return text.try_cast(data_type)


def parse_typed_item(text: Column, attributes: Sequence[str]) -> Column:
    """Parse JSON like ``{"id": {"N": "7"}, "name": {"S": "rent"}}`` to a struct of ``attributes``.

    Each attribute has string fields ``N`` and ``S``. Anything but one JSON object returns null.
    """
    # Once wrapped in an array, trailing content either invalidates it or adds elements.
    is_one_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    schema = ", ".join(f"{name} struct<N: string, S: string>" for name in attributes)
    return when(
        text.rlike(r"\A\s*\{") & is_one_value, from_json(text, schema, _STRICT_JSON)
    )
