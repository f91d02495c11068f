"""Predict and impute categorical columns with a Gini decision tree trained by ``pyspark.ml``.

The fitted model is stored as a small table of nodes that reference the original columns. Scoring is
therefore a single SQL expression that needs no feature vectors and works on streaming DataFrames.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfit.functions.missing import (
    as_double,
    is_integer,
    as_double_or_default,
    type_of,
)
from gapfit.functions.randomness import DEFAULT_SEED
from gapfit.functions.sql import (
    array_literal,
    array_of,
    literal,
    quote,
    with_expressions,
)
from gapfit.operators.columns import select_existing
from gapfit.operators.fills import MISSING_CODE, learn_means
from gapfit.operators.rows import split_by_null
from gapfit.operators.screening import Indicator, find_candidate_indicators
from gapfit.session import run_concurrently
from gapfit.sources import filesystem
from gapfit.sources.workspace import cached, create_local_dataframe, store

# Training caches one value per row and indicator, so keep the partitions small.
_MOST_TASK_ROWS = 50_000
_LEAST_TASK_ROWS = 2_500
_FEW_TASKS = 8
# In cells (rows x indicators): the limit for training without screening, and the pilot sample size.
_FEW_CELLS, _DRAFT_CELLS = 50_000_000, 8_000_000


@dataclass(frozen=True)
class Node:
    """A tree node's training statistics and, for an internal node, its split condition.

    Node ``n`` has the children ``2n`` and ``2n + 1``. A row goes to ``2n`` if its `feature` is at
    most `threshold`, or differs from `code`.
    """

    node_no: int
    row_count: int
    predicted: Any
    gini: float
    feature: str | None = None
    threshold: float | None = None
    code: int | None = None


@dataclass(frozen=True)
class DecisionTree:
    """A fitted decision tree with the means used to impute its numeric features."""

    nodes: list[Node]
    class_type: str
    means: dict[str, float | None]

    def expression(self) -> str:
        """Build SQL for the predicted class, which is null only if there were no training rows."""
        nodes = {node.node_no: node for node in self.nodes}

        def to_sql(node: Node) -> str:
            if node.feature is None:
                return literal(node.predicted)
            left = to_sql(nodes[2 * node.node_no])
            right = to_sql(nodes[2 * node.node_no + 1])
            # Missing values fail every predicate, so each IF puts their subtree in the else branch.
            column = quote(node.feature)
            if node.code == MISSING_CODE:
                return f"IF({column} != {node.code}, {left}, {right})"
            if node.code is not None:
                return f"IF({column} = {node.code}, {right}, {left})"
            if (self.means[node.feature] or 0.0) > node.threshold:
                return f"IF({column} <= {literal(node.threshold)}, {left}, {right})"
            return f"IF({as_double(node.feature)} > {literal(node.threshold)}, {right}, {left})"

        return f"CAST({to_sql(nodes[1]) if nodes else 'NULL'} AS {self.class_type})"

    def transform(self, df: DataFrame, output: str = "predicted") -> DataFrame:
        """Append the predicted class to a batch or streaming DataFrame."""
        return with_expressions(df, {output: self.expression()})

    def fill(self, df: DataFrame, column: str) -> DataFrame:
        """Impute nulls in `column` with predictions, leaving all other values unchanged."""
        return with_expressions(
            df, {column: f"coalesce({quote(column)}, {self.expression()})"}
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node, for inspection."""
        schema = (
            f"node_no int, row_count bigint, predicted {self.class_type}, gini double, "
            "feature string, threshold double, code bigint"
        )
        return create_local_dataframe(
            spark, (asdict(node).values() for node in self.nodes), schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tree and its fill values to a new JSON file."""
        filesystem.create_text_file(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DecisionTree:
        """Load a tree written by `save`."""
        saved = json.loads(filesystem.read_text(spark, path))
        return cls(**saved | {"nodes": [Node(**node) for node in saved["nodes"]]})


def fit_tree(
    df: DataFrame,
    target: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    max_depth: int = 5,
    max_bins: int = 32,
    means: Mapping[str, float | None] | None = None,
) -> DecisionTree:
    """Fit a tree on all rows with a non-null `target`, independent of row order and partitioning.

    `categorical` columns hold integer codes and are one-hot encoded, with null as its own category;
    the target is excluded if listed. Missing numeric values are imputed with `means` (default: the
    training means). Spark derives candidate thresholds from a sample of about 10,000 rows.
    """
    categorical_features = [name for name in categorical if name != target]
    if not (categorical_features or numeric) or max_depth < 1:
        raise ValueError("a tree needs a feature and a depth of at least 1")
    train_df, _ = split_by_null(
        select_existing(df, [target, *categorical_features, *numeric]), target
    )
    row_count, means = run_concurrently(
        df.sparkSession,
        train_df.count,
        lambda: learn_means(train_df, numeric) if means is None else dict(means),
    )
    if not row_count:
        return DecisionTree([], type_of(df, target), means)

    code_columns = [f"code_{i}" for i in range(len(categorical_features))]
    numeric_columns = [f"number_{i}" for i in range(len(numeric))]
    value_exprs = [
        f"STRING({quote(target)})",
        *(
            f"coalesce(BIGINT({quote(name)}), {MISSING_CODE})"
            for name in categorical_features
        ),
        *(
            as_double_or_default(train_df, name, literal(means[name] or 0.0))
            for name in numeric
        ),
    ]
    input_exprs = [
        f"{sql} AS {name}"
        for sql, name in zip(value_exprs, ["text", *code_columns, *numeric_columns])
    ]
    index_columns = ["label", *(f"index_{i}" for i in range(len(categorical_features)))]
    indexer = StringIndexer(inputCols=["text", *code_columns], outputCols=index_columns)
    indexer = indexer.fit(train_df.selectExpr(*input_exprs))
    classes, *column_levels = indexer.labelsArray
    classes = list(map(int, classes)) if is_integer(df, target) else classes
    non_constant = [
        (name, levels)
        for name, levels in zip(code_columns, column_levels)
        if len(levels) > 1
    ]
    indicators = [(name, int(code)) for name, levels in non_constant for code in levels]

    indexed_df = indexer.transform(
        _in_deterministic_order(train_df, row_count).selectExpr(*input_exprs)
    )
    not_finite = (
        " OR ".join(f"isnan({name} * 0)" for name in numeric_columns) or "FALSE"
    )
    label_expr = (
        f"IF({not_finite}, raise_error('a tree needs finite numbers'), label) AS label"
    )
    with cached(
        indexed_df.selectExpr(label_expr, *code_columns, *numeric_columns)
    ) as cached_df:
        nodes = _fit_with_feature_screening(
            cached_df,
            row_count,
            indicators,
            numeric_columns,
            classes,
            max_depth,
            max_bins,
        )
    original_names = dict(
        zip([*code_columns, *numeric_columns], [*categorical_features, *numeric])
    )
    nodes = [
        replace(node, feature=original_names.get(node.feature))
        for node in _prune_redundant_splits(nodes)
    ]
    return DecisionTree(nodes, type_of(df, target), means)


def fill_with_trees(
    df: DataFrame,
    targets: Sequence[str],
    categorical: Sequence[str],
    numeric: Sequence[str],
    max_depth: int = 5,
    max_bins: int = 32,
) -> DataFrame:
    """Impute each target's nulls in order; later trees train on the previously imputed columns.

    The DataFrame is materialized after each target, so no tree is evaluated twice.
    """
    for target in targets:
        df = store(
            fit_tree(df, target, categorical, numeric, max_depth, max_bins).fill(
                df, target
            )
        )
    return df


def _in_deterministic_order(training: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by all columns, so that training always samples the same rows."""
    min_partitions = min(_FEW_TASKS, math.ceil(row_count / _LEAST_TASK_ROWS))
    num_partitions = max(min_partitions, math.ceil(row_count / _MOST_TASK_ROWS))
    columns = [quote(name) for name in training.columns]
    return training.repartition(num_partitions, *columns).sortWithinPartitions(*columns)


def _fit_with_feature_screening(
    rows: DataFrame,
    row_count: int,
    indicators: Sequence[Indicator],
    numeric_columns: Sequence[str],
    classes: Sequence[Any],
    max_depth: int,
    max_bins: int,
) -> list[Node]:
    """Fit on a screened subset of indicators, returning the same nodes as a fit on all features.

    Training time and memory scale with rows times features, yet a tree splits on few codes. A pilot
    tree fitted on a sample selects the initial candidates. The tree is then refitted on all rows
    until no excluded indicator has the best gain at any node. Each iteration finalizes at least one
    more level, and the pilot affects only the number of iterations.
    """

    def fit_nodes(train_df: DataFrame, candidates: set[Indicator]) -> list[Node]:
        # Spark breaks ties by feature index, so preserve the feature order.
        features = [indicator for indicator in indicators if indicator in candidates]
        features += [(name, None) for name in numeric_columns]
        return _grow(train_df, features, classes, max_depth, max_bins)

    def find_candidates(nodes: list[Node]) -> tuple[set[Indicator], set[Indicator]]:
        numbered_nodes = [replace(node, predicted=node.node_no) for node in nodes]
        leaf_expr = DecisionTree(
            numbered_nodes, "bigint", dict.fromkeys(numeric_columns)
        ).expression()
        code_columns = list(dict.fromkeys(name for name, _ in indicators))
        return find_candidate_indicators(
            rows, "label", code_columns, leaf_expr, max_depth
        )

    cell_count = row_count * len(indicators)
    if cell_count <= _FEW_CELLS:
        return fit_nodes(rows, set(indicators))
    sample_df = rows.sample(_DRAFT_CELLS / cell_count, DEFAULT_SEED).repartition(
        _FEW_TASKS
    )
    candidates, required = (
        set.union(*find_candidates(fit_nodes(sample_df, set(indicators)))),
        set(),
    )
    while True:
        nodes = fit_nodes(rows, candidates)
        best, runners_up = find_candidates(nodes)
        if best <= candidates:
            return nodes
        required |= best
        candidates = required | runners_up


def _grow(
    rows: DataFrame,
    features: Sequence[tuple[str, int | None]],
    classes: Sequence[Any],
    max_depth: int,
    max_bins: int,
) -> list[Node]:
    """Fit an unpruned tree for ``label`` on indicator and numeric features and return its nodes.

    ``fit`` always prunes splits whose children predict the same class, but screening needs them
    because an excluded indicator may have a higher gain there. This makes the same internal JVM
    call as ``fit``, with pruning disabled.
    """
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, minInfoGain=1e-12
    )
    classifier._transfer_params_to_java()
    jvm = rows.sparkSession._jvm
    arities = {i: 2 for i, (_, code) in enumerate(features) if code is not None}
    strategy = classifier._java_obj.getOldStrategy(
        jvm.PythonUtils.toScalaMap(arities), len(classes)
    )

    vector = array_to_vector(F.expr(_feature_array_sql(features)))
    train_df = rows.select(
        "label", F.lit(1.0).alias("weight"), vector.alias("features")
    )
    reflection = getattr(
        getattr(jvm.org.apache.spark.sql.catalyst, "ScalaReflection$"), "MODULE$"
    )
    instance_type = (
        reflection.mirror().staticClass("org.apache.spark.ml.feature.Instance").toType()
    )
    instances = getattr(train_df._jdf, "as")(
        reflection.encoderFor(instance_type, False)
    ).rdd()

    scala_none = jvm.scala.Option.empty()
    prune = False
    (model,) = jvm.org.apache.spark.ml.tree.impl.RandomForest.run(
        instances, strategy, 1, "all", DEFAULT_SEED, scala_none, prune, scala_none
    )
    return list(_traverse_nodes(model.rootNode(), 1, features, classes))


def _feature_array_sql(features: Sequence[tuple[str, int | None]]) -> str:
    """Build SQL for the feature array: each column's one-hot indicators, then the numeric features.

    Each one-hot block is sliced from one array literal, so generated code size does not depend on
    the column's cardinality.
    """
    blocks = []
    for name in dict.fromkeys(name for name, code in features if code is not None):
        codes = [code for column, code in features if column == name]
        zeros = [0] * len(codes)
        start = f"{len(codes) + 2} - INT(array_position({array_literal(codes, 'bigint')}, {name}))"
        pattern = array_literal([*zeros, 1, *zeros], "double")
        blocks.append(f"slice({pattern}, {start}, {len(codes)})")
    # Spark ML rejects empty feature vectors.
    numeric_exprs = [name for name, code in features if code is None] or ["0D"]
    return f"concat({', '.join([*blocks, array_of(numeric_exprs)])})"


def _prune_redundant_splits(nodes: Sequence[Node]) -> list[Node]:
    """Collapse subtrees whose leaves all predict the same class; return nodes sorted by number."""
    nodes_by_no = {node.node_no: node for node in nodes}
    for node_no in sorted(
        (node.node_no for node in nodes if node.feature), reverse=True
    ):
        left = nodes_by_no[2 * node_no]
        right = nodes_by_no[2 * node_no + 1]
        if not (left.feature or right.feature) and left.predicted == right.predicted:
            node = nodes_by_no[node_no]
            nodes_by_no[node_no] = Node(
                node_no, node.row_count, left.predicted, node.gini
            )
            del nodes_by_no[left.node_no], nodes_by_no[right.node_no]
    return [nodes_by_no[node_no] for node_no in sorted(nodes_by_no)]


def _traverse_nodes(
    java_node: Any,
    node_no: int,
    features: Sequence[tuple[str, int | None]],
    classes: Sequence[Any],
) -> Iterator[Node]:
    """Yield a JVM subtree's nodes in preorder. `features` maps each index to a column and code."""
    predicted = classes[int(java_node.prediction())]
    node = Node(
        node_no, int(java_node.impurityStats().count()), predicted, java_node.impurity()
    )
    if not java_node.numDescendants():
        yield node
        return
    split = java_node.split()
    children = [java_node.leftChild(), java_node.rightChild()]
    feature, code = features[split.featureIndex()]
    if code is None:
        yield replace(node, feature=feature, threshold=split.threshold())
    else:
        yield replace(node, feature=feature, code=code)
        if 1.0 in split.leftCategories():
            children.reverse()
    for child_no, child in enumerate(children, 2 * node_no):
        yield from _traverse_nodes(child, child_no, features, classes)
