"""Deterministic pseudorandom numbers and hashes computed from row values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    count,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

FRACTION_BITS = 53


def hash_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1) determined by the key, seed and salt.

    Unlike ``rand``, it does not depend on a row's partition or position, so a task retried
    after executor loss produces the same values.
    """
    digest = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(digest, 64 - FRACTION_BITS) / float(2**FRACTION_BITS)


def md5_bucket(key: Column, num_buckets: int) -> Column:
    """Return the first 32 bits of the key's MD5 modulo ``num_buckets``. Portable across tools."""
    leading_bits = conv(substring(md5(key), 1, 8), 16, 10).cast("long")
    return (leading_bits % num_buckets).cast("int")


def fingerprint(*columns: str) -> Column:
    """Return an aggregate checksum that is independent of row order but sensitive to duplicates."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(20,0)"))
    return md5(concat_ws(":", count("*").cast("string"), hash_sum.cast("string")))
