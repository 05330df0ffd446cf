"""Estimator / model base classes that fit into ``pyspark.ml.Pipeline``.

A fit runs aggregate jobs and keeps only small, bounded statistics (numbers
per column, or per category level of a low-cardinality column). The fitted
model's ``transform`` is a lazy projection.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


class FittedModel(Model):
    """A Spark ML model whose transform is a projection built from fitted statistics."""

    def __init__(self):
        super().__init__()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raise NotImplementedError


class ColumnEstimator(Estimator):
    """A Spark ML estimator over a list of columns."""

    def __init__(self, columns=None):
        super().__init__()
        self.columns = list(columns) if columns is not None else None

    def _columns(self, df: DataFrame) -> list[str]:
        from rentwise.operators.stats import numeric_columns

        return [c for c in self.columns if c in df.columns] if self.columns is not None else numeric_columns(df)
