"""Fingerprints for comparing groups of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_lossless_json(nested: Column) -> Column:
    """Serialize a struct, array, map or variant to JSON losslessly, preserving null positions."""
    return F.to_json(nested, _LOSSLESS_JSON_OPTIONS)


def multiset_fingerprint(*values: Column) -> Column:
    """Aggregate a group's rows into an order-independent fingerprint that counts duplicates.

    Sums two independent 64-bit hashes of each row, which allows partial aggregation before the
    shuffle and gives a fixed-size result. The collision probability is about 2**-128.
    All-null rows are skipped, just as ``collect_list`` skips nulls. Spark's hash ignores nulls
    inside nested values, so serialize those with ``to_lossless_json`` first.
    """
    not_null_flags = [value.isNotNull() for value in values]
    any_not_null = F.greatest(*not_null_flags, F.lit(False))

    def sum_row_hashes(seed: int) -> Column:
        # The hash ignores nulls, so the flags distinguish (null, "a") from ("a", null).
        row_hash = F.xxhash64(F.lit(seed), *values, *not_null_flags)
        return F.sum(F.when(any_not_null, row_hash.cast("decimal(28,0)")))

    return F.struct(sum_row_hashes(1).alias("first"), sum_row_hashes(2).alias("second"))
