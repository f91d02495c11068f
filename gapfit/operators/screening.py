"""Feature screening for decision trees: select candidate one-hot indicators from grouped counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapfit.functions.sql import quote
from gapfit.operators.columns import unpivot_expressions

Indicator = tuple[str, int]

# Floating-point rounding can reorder gains that differ by less than this.
_ROUNDING_TOLERANCE = 5e-13
# A runner-up ranks in a node's top _RUNNERS_UP splits, with at least _CLOSE times the best gain.
_RUNNERS_UP, _CLOSE = 5, 0.6


def find_candidate_indicators(
    df: DataFrame,
    label: str,
    code_columns: Sequence[str],
    leaf_expr: str,
    max_depth: int,
) -> tuple[set[Indicator], set[Indicator]]:
    """Return the indicators with the best gain at any tree node, and the runners-up.

    `leaf_expr` is SQL for each row's leaf node number; node ``n`` has the children ``2n`` and
    ``2n + 1``. At each node shallower than `max_depth`, every category code is compared with the
    current split by Gini gain over all rows. This takes one scan and needs no one-hot encoding.
    """
    assigned_df = df.selectExpr(
        f"{leaf_expr} AS _leaf", f"{quote(label)} AS _label", *map(quote, code_columns)
    )
    leaf_counts_df = (
        unpivot_expressions(
            assigned_df, ["_leaf", *map(quote, code_columns)], "_leaf", "_label"
        )
        .groupBy("_leaf", "_label", "position", "value")
        .count()
    )
    # Position 0 represents the node's current split; its value is the child the rows are routed to.
    node_counts_df = (
        leaf_counts_df.selectExpr("*", f"explode(sequence(0, {max_depth})) AS up")
        .selectExpr(
            "shiftright(_leaf, up) AS node_no",
            "position",
            "IF(position = 0 AND up > 0, shiftright(_leaf, up - 1), value) AS value",
            "_label",
            "count",
        )
        .where(f"node_no BETWEEN 1 AND {2**max_depth - 1}")
        .groupBy("node_no", "position", "value", "_label")
        .agg(F.sum("count").cast("decimal(18)").alias("inside"))
    )
    gain_window = "OVER (PARTITION BY node_no ORDER BY gain DESC)"
    ranked_df = _compute_gini_gains(node_counts_df).selectExpr(
        "position",
        "value",
        f"gain >= first(gain) {gain_window} - {_ROUNDING_TOLERANCE} AS wins",
        f"gain >= first(gain) {gain_window} * {_CLOSE} "
        f"AND row_number() {gain_window} <= {_RUNNERS_UP} AS is_close",
    )
    candidates = ranked_df.where("position > 0 AND (wins OR is_close)").collect()
    best = {
        (code_columns[row.position - 1], row.value) for row in candidates if row.wins
    }
    return (
        best,
        {(code_columns[row.position - 1], row.value) for row in candidates} - best,
    )


def _compute_gini_gains(counts_df: DataFrame) -> DataFrame:
    """Compute the Gini gain of each one-vs-rest split per node, keeping only positive gains.

    Squared counts are summed as decimals to avoid catastrophic cancellation in double precision.
    """
    class_count_expr = "sum(inside) OVER (PARTITION BY node_no, position, _label)"
    node_window = "OVER (PARTITION BY node_no, position)"
    sums_df = (
        counts_df.selectExpr("*", f"{class_count_expr} AS class_rows")
        .groupBy("node_no", "position", "value")
        .agg(
            F.expr("sum(inside) AS own_rows"),
            F.expr("sum(inside * inside) AS squares"),
            F.expr("sum(inside * class_rows) AS products"),
        )
        .selectExpr(
            "*",
            f"sum(own_rows) {node_window} AS node_rows",
            f"sum(products) {node_window} AS node_squares",
        )
    )
    value_term = "DOUBLE(squares) / own_rows"
    rest_term = "try_divide(DOUBLE(node_squares - 2 * products + squares), node_rows - own_rows)"
    gain_expr = f"({value_term} + {rest_term} - DOUBLE(node_squares) / node_rows) / node_rows AS gain"
    return sums_df.selectExpr("node_no", "position", "value", gain_expr).where(
        f"gain > {_ROUNDING_TOLERANCE}"
    )
