"""Strict parsing of raw text.

Spark's built-in casts and parsers are lenient: they accept ``2.5`` as an integer, ``2024`` as a
date and JSON with trailing garbage. Ingestion must reject such values, so these return null.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyloom.functions import ColumnOrName, as_column

_INTEGER = r"-?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_FLAG = r"[01]"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def strict_cast(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed or out of range."""
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def _get_type_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return _INTEGER
        case DecimalType(scale=scale):
            return rf"{_INTEGER}(\.[0-9]{{1,{scale}}})?"
        case FractionalType():
            return rf"{_INTEGER}(\.[0-9]+)?([eE][-+]?[0-9]+)?"
        case BooleanType():
            return _FLAG
        case DateType():
            return _DATE
        case TimestampNTZType():
            return f"{_DATE}T{_TIME}"
    raise ValueError(f"no strict notation for {data_type.simpleString()}")


def split_csv_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Split a CSV record, preserving quotes. Return null unless it has ``num_fields`` fields."""
    line = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(line, F.lit(f",({_CSV_FIELD})"))
    return F.when(line.rlike(rf"\A(?:,{_CSV_FIELD}){{{num_fields}}}\z"), fields)


def unquote_csv_field(field: Column) -> Column:
    """Unquote and trim a CSV field, returning null if the result is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.trim(F.when(field.startswith('"'), unquoted).otherwise(field)), F.lit("")
    )


def parse_json_object(line: ColumnOrName, schema: StructType) -> Column:
    """Parse a line into a struct, returning null unless it is exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array, followed by a sentinel object with a random key. The sentinel is the second
    element only if nothing follows the object. Declare fields as strings or variants, which accept
    any value.
    """
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(
        F.lit(f'{{"{sentinel}":['), line, F.lit(f',{{"{sentinel}":true}}]}}')
    )
    item_schema = StructType([*schema, StructField(sentinel, BooleanType())])
    envelope_schema = (
        StructType().add(sentinel, ArrayType(item_schema)).add("corrupt", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & F.get(parsed[sentinel], 1)[sentinel]
        return F.when(is_valid, F.get(parsed[sentinel], 0).dropFields(sentinel))

    # Transforming a one-element array binds the envelope to a lambda variable, so it is parsed once.
    return F.transform(
        F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON)), unwrap
    )[0]
