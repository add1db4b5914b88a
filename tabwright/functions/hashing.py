"""Deterministic hash bucketing that is reproducible across engines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, salt: int | str, num_buckets: int) -> Column:
    """Return the first 32 bits of the MD5 of ``<salt>:<key>``, modulo ``num_buckets``.

    Returns null for a null key. The bucket depends only on the key, so it is unaffected by other
    rows, partitioning or task retries.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets
    ).cast("int")
