"""Deterministic pseudorandom numbers derived from a row's key.

``rand(seed)`` depends on partitioning and row order, so its output changes when the input is
repartitioned or a task is retried. Hashing the key makes the result reproducible.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapfit.functions.missing import is_integer
from gapfit.functions.sql import quote

DEFAULT_SEED = 12345


def key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL for a 64-bit hash of the key columns.

    Integers are cast to BIGINT so they hash consistently when schema inference picks different
    widths across files. Null flags distinguish ``(1, null)`` from ``(null, 1)``.
    """
    if not keys:
        raise ValueError("at least one key column is needed")
    key_exprs = [
        f"BIGINT({quote(key)})" if is_integer(df, key) else quote(key) for key in keys
    ]
    null_flags = [f"{quote(key)} IS NULL" for key in keys[1:]]
    return f"xxhash64({', '.join(key_exprs + null_flags)})"


def uniform(hashed_key: str, seed: int, stream_name: str) -> str:
    """Build SQL for a uniform value in [0, 1). Different stream names give independent values."""
    digest = hashlib.blake2b(f"{seed}:{stream_name}".encode(), digest_size=7).digest()
    salt = int.from_bytes(digest, "big")
    return f"(shiftrightunsigned(xxhash64({salt}L, {hashed_key}), 11) / {2**53}D)"
