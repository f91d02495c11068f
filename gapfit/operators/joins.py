"""Skew-aware joins that keep partitions balanced when the join key has hot values."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.missing import type_of
from gapfit.functions.randomness import DEFAULT_SEED
from gapfit.functions.sql import quote
from gapfit.operators.sketches import approx_frequent_values
from gapfit.session import shuffle_partitions
from gapfit.sources.workspace import estimated_bytes

# Keys with at least this share of the rows are salted across tasks. At most about 1 / share keys
# can qualify; milder skew is left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.01

_HOT_KEY_SAMPLE_FRACTION = 0.05

# Smaller tables have too few input splits to salt by partition ID and are repartitioned first.
_FEW_SPLITS_BYTES = 1 << 30

# Hash tables cannot spill, so keep each task's build side below the default broadcast threshold.
_HASHED_BYTES_PER_TASK = 8 << 20

# Hashing uses more memory per row than sorting, so the probe side must be this many times larger.
_HASHED_SIZE_RATIO = 3


def join_on_key(
    observations: DataFrame,
    entities: DataFrame,
    key: str,
    how: str = "inner",
    get_hot_keys: Callable[[], list] | None = None,
) -> DataFrame:
    """Add entity columns to observations with a skew-aware ``inner`` or ``left`` join.

    The join key appears once in the output, duplicate keys fan out and null keys never match. If
    either side can be broadcast, there is no shuffle to balance. Otherwise the observations' hot
    keys are salted: AQE measures partitions by input size, so it misses skew when narrow rows
    become wide in the join. Streams cannot be measured in advance and are left to AQE.
    Hot keys are estimated from a sample unless the caller supplies `get_hot_keys`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if (
        observations.isStreaming
        or _fits_broadcast(entities)
        or _fits_broadcast(observations)
    ):
        return observations.join(entities, key, how)
    hot_keys = get_hot_keys() if get_hot_keys else find_hot_keys(observations, key)
    if not hot_keys and how == "inner":
        # Skip salting so that tables bucketed by the join key avoid a shuffle.
        return observations.join(entities, key)
    return salted_join(observations, entities, key, hot_keys, how)


def find_hot_keys(df: DataFrame, key: str, min_share: float = HOT_KEY_SHARE) -> list:
    """Estimate from a sample which keys each account for at least `min_share` of the rows."""
    sampled_keys = df.select(quote(key)).sample(
        _HOT_KEY_SAMPLE_FRACTION, seed=DEFAULT_SEED
    )
    frequent_keys = approx_frequent_values(sampled_keys, [key], min_share)
    typed_keys = frequent_keys.selectExpr(f"CAST(category AS {type_of(df, key)})")
    return [value for (value,) in typed_keys.collect()]


def salted_join(
    observations: DataFrame,
    entities: DataFrame,
    key: str,
    hot: list,
    how: str = "inner",
) -> DataFrame:
    """Join on `key`, salting the `hot` keys and null keys across all shuffle partitions.

    Hot observations are salted by input partition ID, which also spreads exact duplicates and is
    deterministic across task retries. Only entities with hot keys are replicated.
    """
    num_partitions = shuffle_partitions(observations.sparkSession)
    if hot and estimated_bytes(observations) < _FEW_SPLITS_BYTES:
        observations = observations.repartition(2 * num_partitions)
    num_salts = 4 * num_partitions
    key_col = F.col(quote(key))
    is_hot = key_col.isin(hot)
    row_salt = F.when(
        is_hot | key_col.isNull(), F.spark_partition_id() % num_salts
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        observations.withColumn("_salt", row_salt)
        .join(entities.withColumn("_salt", exploded_salts), [key, "_salt"], how)
        .drop("_salt")
    )


def replace_column_by_key(
    df: DataFrame, updates: DataFrame, column: str, key: str
) -> DataFrame:
    """Replace `column` from `updates`, preserving column order and dropping unmatched rows.

    Uses a shuffle hash join when each task's partition of the updates fits in memory, so the wide
    rows are streamed without being buffered, sorted or spilled.
    """
    base_df = df.drop(column)
    new_values = updates.select(quote(key), quote(column))
    if _suits_hash_join(base_df, new_values):
        new_values = new_values.hint("shuffle_hash")
    return join_on_key(base_df, new_values, key).selectExpr(*map(quote, df.columns))


def upsert(current: DataFrame, updates: DataFrame, key: str, version: str) -> DataFrame:
    """Merge two tables with unique keys, keeping the higher `version`, or the update on a tie.

    The merge is idempotent, and late-arriving updates with an older version are ignored.
    """
    row_struct = f"struct({', '.join(map(quote, current.columns))})"
    joined = current.selectExpr(quote(key), f"{row_struct} AS _old").join(
        updates.selectExpr(quote(key), f"{row_struct} AS _new"), key, "full"
    )
    keep_old = f"_new IS NULL OR _old.{quote(version)} > _new.{quote(version)}"
    return joined.selectExpr(f"IF({keep_old}, _old, _new) AS _row").select("_row.*")


def join_audit(observations: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the matches, unmatched rows and fan-out of `join_on_key`.

    The join itself is never run: both sides are counted per key, with map-side aggregation.
    """
    keys = observations.selectExpr(f"{quote(key)} AS key", "TRUE AS observed").union(
        entities.selectExpr(quote(key), "FALSE")
    )
    key_counts = keys.groupBy("key").agg(
        F.expr("count_if(observed) AS observations"),
        F.expr("count_if(NOT observed) AS entities"),
    )
    join_counts = key_counts.selectExpr(
        "*", "IF(key IS NULL, 0, observations * entities) AS joined"
    )
    totals = {
        "entity_rows": "sum(entities)",
        "observation_rows": "sum(observations)",
        "null_key_rows": "sum(observations) FILTER (WHERE key IS NULL)",
        "unmatched_rows": "sum(observations) FILTER (WHERE key IS NOT NULL AND entities = 0)",
        "joined_rows": "sum(joined)",
        "matched_keys": "count_if(joined > 0)",
        "repeated_keys": "count_if(joined > 1)",
        "max_rows_per_key": "max(joined)",
    }
    return join_counts.selectExpr(
        *(f"coalesce({sql}, 0) AS {name}" for name, sql in totals.items())
    )


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def _suits_hash_join(probe_df: DataFrame, build_df: DataFrame) -> bool:
    """Check if `build_df` is too big to broadcast but small per task and relative to `probe_df`."""
    if probe_df.isStreaming or _fits_broadcast(build_df):
        return False
    max_bytes = _HASHED_BYTES_PER_TASK * shuffle_partitions(build_df.sparkSession)
    return estimated_bytes(build_df) <= min(
        max_bytes, estimated_bytes(probe_df) // _HASHED_SIZE_RATIO
    )
