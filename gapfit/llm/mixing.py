"""Mix sources to target weights with exact word counts, using only DataFrame functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapfit.functions.randomness import DEFAULT_SEED
from gapfit.llm.documents import row_key, unique_column_name, replace_text
from gapfit.session import shuffle_partitions
from gapfit.sources.workspace import store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using `default` for unlisted sources."""
    weight_map = F.create_map(
        *(F.lit(item) for name in weights for item in (name, weights[name]))
    )
    return F.coalesce(
        F.try_element_at(weight_map, "source").cast("double"), F.lit(default)
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign `weights` to sources round-robin, in code point order with nulls last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return F.get(F.lit([float(weight) for weight in weights]), index)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    A budget of `share` times the total word count is allocated to sources by `weight`. Each source
    is capped at `max_epochs` times its size, and any shortfall is redistributed to the others. A
    source is shuffled, repeated as needed and truncated at its target, rounded to a whole word, so
    at most one document per source is partially included.

    Appends ``size`` (word count), ``source_size``, ``target`` (per source) and ``taken``. A null
    text has size 0, a null source is treated like any other, and sources with zero weight or no
    words contribute nothing. Duplicate rows count as separate documents. Ordering depends only on
    id, text and seed. A text of any length may be truncated. Existing columns with these four names
    are replaced, and empty input returns no rows.
    """
    plan_col = unique_column_name(docs, "mix")
    planned = _with_mix_plan(docs, plan_col, weight, share, max_epochs, seed)
    fields = ("size", "source_size", "target", "taken")
    return planned.withColumns(
        {field: F.col(plan_col)[field] for field in fields}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the mix defined by `plan_mix`, with one row for each time a document is sampled.

    The output has the same columns as `docs`. The document that crosses a source's word budget is
    truncated after the last word within budget.
    """
    plan_col = unique_column_name(docs, "mix")
    remaining_col = unique_column_name(docs, "words_left")
    word_count = F.col(plan_col)["size"]
    sampled_words = F.col(plan_col)["taken"]
    copies = (
        _with_mix_plan(docs, plan_col, weight, share, max_epochs, seed)
        .where(sampled_words > 0)
        .withColumn(
            remaining_col, F.explode(F.sequence(sampled_words, F.lit(1), -word_count))
        )
    )
    truncated = F.array_join(
        F.slice(
            F.split("text", _WORD_END_PATTERN), 1, F.col(remaining_col).cast("int")
        ),
        "",
    )
    text = F.when(F.col(remaining_col) < word_count, truncated).otherwise(F.col("text"))
    return replace_text(copies, text).drop(plan_col, remaining_col)


def _with_mix_plan(
    docs: DataFrame,
    plan_col: str,
    weight: Column,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Append each document's mix allocation as the struct column `plan_col`.

    Hash keys are uniformly distributed, so their leading bits range-partition a source of any size
    evenly without sampling. Each task computes a running word count within one range and offsets
    it by the total of the preceding ranges.
    """
    size_col, key_col, partition_col = (
        unique_column_name(docs, name) for name in ("words", "key", "slot")
    )
    range_bits = shuffle_partitions(docs.sparkSession).bit_length() + 2
    key_range = F.shiftright(key_col, 64 - range_bits)
    keyed = docs.withColumns(
        {
            size_col: F.coalesce(
                F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
            ).cast("long"),
            key_col: F.xxhash64(row_key(), F.lit(seed)),
        }
    ).withColumn(partition_col, F.concat_ws(":", key_range, "source"))

    ranges = store(
        keyed.select(
            F.col(partition_col).alias("slot"),
            "source",
            key_range.alias("range"),
            size_col,
        )
        .groupBy("slot", "source", "range")
        .agg(F.sum(size_col).alias("words")),
        wide=False,
    )
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = _compute_source_targets(
        sources, weight, share, max_epochs
    ).withColumnRenamed("source", "owner")
    offset = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col(
        "words"
    )
    partition_plans = store(
        ranges.join(targets, F.expr("source <=> owner")).select(
            F.col("slot").alias(partition_col),
            F.struct(offset.alias("offset"), "source_size", "target").alias(plan_col),
        ),
        wide=False,
    )

    word_count = F.col(size_col)
    source_size = F.col(plan_col)["source_size"]
    target = F.col(plan_col)["target"]
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_words = (
        F.col(plan_col)["offset"] + F.sum(word_count).over(running_window) - word_count
    )
    budget = F.round(target).cast("long")
    epoch_size = F.greatest(source_size, F.lit(1))
    last_epoch_words = F.greatest(
        F.least(budget % epoch_size - preceding_words, word_count), F.lit(0)
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * word_count + last_epoch_words
    )
    plan = F.struct(
        word_count.alias("size"),
        source_size.alias("source_size"),
        target.alias("target"),
        sampled_words.alias("taken"),
    )
    return (
        keyed.join(partition_plans, partition_col)
        .withColumn(plan_col, plan)
        .drop(size_col, key_col, partition_col)
    )


def _compute_source_targets(
    sources: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling, given one row per source.

    Sources reach their caps in order of cap per unit of weight. Assuming the first k are capped
    gives a level (words per unit of weight) for the rest. The true level is the maximum over k.
    """
    order_by_cap = "ORDER BY try_divide(most, weight) NULLS FIRST, source"
    allocated = f"sum(most) OVER ({order_by_cap} ROWS UNBOUNDED PRECEDING) - most"
    remaining_weight = f"sum(weight) OVER ({order_by_cap} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    level = f"try_divide({share}D * sum(source_size) OVER () - ({allocated}), {remaining_weight})"
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.expr(f"if(weight > 0, {max_epochs} * source_size, 0)"))
        .withColumn("level", F.expr(level))
        .selectExpr(
            "source",
            "source_size",
            "least(most, weight * max(level) OVER ()) AS target",
        )
    )
