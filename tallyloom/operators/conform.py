"""Turning raw fields into the columns of a declared schema."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.parsing import strict_cast


def conform(
    df: DataFrame,
    mapping: Mapping[str, ColumnOrName],
    schema: StructType,
    defaults: Mapping[str, object] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename and cast string fields to match ``schema``, and add an ``is_valid`` flag.

    ``mapping`` gives the source of each schema column; unmapped columns are read by name.
    ``defaults`` replace null inputs, but not values that fail to cast. A row is invalid if any cast
    fails or a non-nullable column ends up null. No rows are dropped, and the ``keep`` columns pass
    through unchanged.
    """
    defaults = defaults or {}
    raw_columns = [
        as_column(mapping.get(name, name)).alias(name) for name in schema.names
    ]
    typed_columns, checks = [], []
    for field in schema:
        raw = F.col(field.name)
        value = strict_cast(raw, field.dataType)
        if field.name in defaults:
            default = F.lit(defaults[field.name]).cast(field.dataType)
            value = F.when(raw.isNull(), default).otherwise(value)
        typed_columns.append(value.alias(field.name))
        checks.append(
            value.isNotNull() | raw.isNull() if field.nullable else value.isNotNull()
        )
    return df.select(*keep, *raw_columns).select(
        *keep, *typed_columns, reduce(and_, checks).alias("is_valid")
    )
