"""Repeatable stand-ins for random draws. A retried task or a rerun draws the same values."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions import ColumnOrName, as_column

HASH_RANGE = 2**32


def salted_hash(salt: Column, key: ColumnOrName) -> Column:
    """The first 32 bits of the MD5 digest of ``salt:key``, which any other system can repeat."""
    digest = F.md5(F.concat(salt, F.lit(":"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate: a name for the rows' content, whatever their order."""
    # A null leaves a hash as it is, so it has to be marked.
    row = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)")
    return F.md5(F.concat_ws(":", F.count("*"), F.sum(row)))


def weighted_choice(hash_value: ColumnOrName, weights: Mapping[str, float]) -> Column:
    """The name whose share of the hash range holds ``hash_value``, in the order given."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive, and there must be at least one")
    *earlier, last = weights
    total = sum(weights.values())
    choices = [
        F.when(as_column(hash_value) < HASH_RANGE * bound / total, name)
        for name, bound in zip(earlier, accumulate(weights.values()))
    ]
    return F.coalesce(*choices, F.lit(last))
