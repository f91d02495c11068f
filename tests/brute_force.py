"""Unoptimized single-machine reference implementations of the jobs, in pandas and NumPy."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from gapfit.presets import (
    CATEGORICAL_COLUMNS,
    DEFAULT_FILL_VALUES,
    NUMERIC_COLUMNS,
    REGRESSORS,
)
from gapfit.queries.inputs import PROPERTY_TYPES


def read(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas(
        ignore_metadata=True
    )


def load_sales(data_dir, year):
    transactions = read(data_dir, f"transactions_{year}").dropna(subset="parcelid")
    properties = read(data_dir, f"properties_{year}")
    return transactions.astype({"parcelid": "int64"}).merge(properties, on="parcelid")


def labelled(df):
    return df.dropna(subset="logerror")


def fill_defaults(df):
    return df.fillna(DEFAULT_FILL_VALUES).assign(
        fireplaceflag=df.fireplaceflag.eq(True)
    )


def means(df, columns):
    """Return column means for imputation, truncating integer columns and skipping all-null ones."""
    column_means = df[list(columns)].astype(float).mean().dropna()
    return {
        name: float(math.trunc(mean) if PROPERTY_TYPES.get(name) == "int" else mean)
        for name, mean in column_means.items()
    }


@dataclass
class LinearFit:
    intercept: float
    weights: pd.Series
    fills: dict
    rows: int

    def predict(self, df):
        x = df[self.weights.index].astype(float).fillna(self.fills).fillna(0)
        return x @ self.weights + self.intercept

    def terms(self):
        return [("intercept", self.intercept), *self.weights.items()]


def fit(df, features=REGRESSORS, label="logerror", fill_values=None):
    """Fit a least-squares model by singular value decomposition of the standardized features."""
    fill_values = means(df, features) | (fill_values or {})
    df = df.dropna(subset=label)
    x = df[list(features)].astype(float).fillna(fill_values).fillna(0)
    y = df[label]
    nonconstant = x.loc[:, x.max() > x.min()]
    solution = np.linalg.lstsq(
        (nonconstant - nonconstant.mean()) / nonconstant.std(), y - y.mean(), rcond=1e-9
    )[0]
    weights = (solution / nonconstant.std()).reindex(x.columns, fill_value=0.0)
    return LinearFit(
        float(y.mean() - x.mean() @ weights), weights, fill_values, len(df)
    )


def score_rows(df, model):
    prediction = model.predict(df)
    return df.assign(prediction=prediction, residual=df.logerror - prediction)


def score_2017_sales(data_dir):
    """Score the 2017 sales with a model trained on the 2016 sales."""
    return score_rows(load_sales(data_dir, 2017), fit(load_sales(data_dir, 2016)))


def rmse(errors):
    return math.sqrt((errors**2).mean()) if errors.count() else None


def compute_metrics(df):
    """Return RMSE, MAE, MSE, explained variance and R squared for labelled, scored rows."""
    y, errors = df.logerror, df.residual
    mse = (errors**2).mean()
    r2 = 1 - mse / y.var(ddof=0) if y.nunique() > 1 else None
    return (
        rmse(errors),
        errors.abs().mean(),
        mse,
        ((df.prediction - y.mean()) ** 2).mean(),
        r2,
    )


def transaction_month(df):
    return df.transactiondate.map(lambda date: date.replace(day=1))


def one_hot_encode(df, train_df, columns):
    """One-hot encode `columns`, dropping the least frequent training category of each.

    Return `df` with the indicator columns added, and the names of those columns.
    """
    indicators = {}
    for column in columns:
        counts = train_df[column].value_counts()
        for level in sorted(counts.index, key=lambda level: (-counts[level], level))[
            :-1
        ]:
            indicators[f"{column}={level}"] = df[column] == level
    return df.join(pd.DataFrame(indicators, index=df.index)), list(indicators)


def tree_features(df, target, fill_values):
    categorical_df = df[
        [name for name in CATEGORICAL_COLUMNS if name != target]
    ].fillna(404)
    return categorical_df, df[list(NUMERIC_COLUMNS)].astype(float).fillna(
        fill_values
    ).fillna(0)


def greedy_tree_accuracy(categorical_df, numeric_df, labels, max_depth=5):
    """Return the training accuracy of a Gini decision tree with exhaustive split search."""
    x = np.hstack(
        [
            pd.get_dummies(categorical_df.astype(str)).to_numpy(float),
            numeric_df.to_numpy(),
        ]
    )
    return _count_correct_predictions(
        x, pd.get_dummies(labels).to_numpy(float), max_depth
    ) / len(labels)


def _count_correct_predictions(x, one_hot_labels, depth):
    class_counts = one_hot_labels.sum(axis=0)
    best_purity, best_mask = class_counts @ class_counts / len(x) + 1e-9, None
    for column in x.T if depth else ():
        order = np.argsort(column)
        splits = np.flatnonzero(np.diff(column[order]))
        left_counts = one_hot_labels[order].cumsum(axis=0)[splits]
        purity = sum(
            (counts**2).sum(axis=1) / counts.sum(axis=1)
            for counts in (left_counts, class_counts - left_counts)
        )
        if len(splits) and purity.max() > best_purity:
            best_purity, best_mask = (
                purity.max(),
                column <= column[order[splits[purity.argmax()]]],
            )
    if best_mask is None:
        return class_counts.max()
    return sum(
        _count_correct_predictions(x[mask], one_hot_labels[mask], depth - 1)
        for mask in (best_mask, ~best_mask)
    )
