"""Feature selection. Columns not listed in a selector's `columns` pass through unchanged."""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabkiln.functions import sql
from tabkiln.models.logistic import Regression, logistic_batch
from tabkiln.models.training import LOGISTIC_REGRESSION, ModelSpec, TrainingSet, train
from tabkiln.operators.base import TransformerStep, EstimatorStep
from tabkiln.primitives.batches import local_table
from tabkiln.primitives.moments import pairwise_correlations
from tabkiln.primitives.quantiles import order_statistics
from tabkiln.primitives.summaries import (
    Summary,
    class_index,
    require_classes,
    unpivot_numeric,
    summarise,
)

log = logging.getLogger(__name__)

VARIANCE_THRESHOLD = 0.01
MAX_FEATURES = 100


def rank_scores(scores: Sequence[float]) -> list[int]:
    """Rank scores in descending order, starting at 1. Ties are broken by input order."""
    return (
        np.argsort(np.argsort(-np.asarray(scores, float), kind="stable")) + 1
    ).tolist()


@dataclass
class SelectorModel(TransformerStep):
    """Drops the features that are not in `kept`. `evidence` holds each feature's selection statistics."""

    kept: list[str]
    evidence: dict[str, list]
    evidence_schema: str

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.evidence and not self.kept:
            log.warning("Feature selection keeps none of %s", ", ".join(self.evidence))

    def dropped(self) -> list[str]:
        return [name for name in self.evidence if name not in self.kept]

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, *stats, name in self.kept) for name, stats in self.evidence.items()
        ]
        return local_table(
            spark, rows, f"feature string, {self.evidence_schema}, kept boolean"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped())

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.dropped(), "drop")


@dataclass
class VarianceSelector(EstimatorStep):
    """Selects the columns whose population variance is strictly above the threshold."""

    columns: Sequence[str]
    threshold: float = VARIANCE_THRESHOLD

    def _fit(self, df: DataFrame) -> SelectorModel:
        return self.fit_summarised(summarise(df, self.columns))

    def fit_summarised(
        self, precomputed_summaries: Mapping[str, Summary]
    ) -> SelectorModel:
        summaries = {name: precomputed_summaries[name] for name in self.columns}
        selected = [
            name
            for name, summary in summaries.items()
            if summary.count and summary.variance > self.threshold
        ]
        return SelectorModel(
            selected,
            {name: [summary.variance] for name, summary in summaries.items()},
            "variance double",
        )


@dataclass
class CorrelationSelector(EstimatorStep):
    """Checks columns in order, dropping any whose absolute correlation with a selected one exceeds the threshold."""

    columns: Sequence[str]
    threshold: float = 0.9

    def _fit(self, df: DataFrame) -> SelectorModel:
        _, corr = pairwise_correlations(df, summarise(df, self.columns))
        selected, stats = [], {}
        for i, name in enumerate(self.columns):
            correlated_idx = next(
                (j for j in selected if abs(corr[i, j]) > self.threshold), None
            )
            if correlated_idx is None:
                selected.append(i)
            stats[name] = (
                [None, None]
                if correlated_idx is None
                else [self.columns[correlated_idx], float(corr[i, correlated_idx])]
            )
        return SelectorModel(
            [self.columns[i] for i in selected],
            stats,
            "dropped_for string, correlation double",
        )


@dataclass
class MutualInfoSelector(EstimatorStep):
    """Selects the columns with the highest mutual information with the label.

    Columns are discretised into equal-frequency bins, and equal values share a bin.
    """

    columns: Sequence[str]
    label: str
    keep: int = MAX_FEATURES
    bins: int = 10

    def _fit(self, df: DataFrame) -> SelectorModel:
        joint_counts = defaultdict(dict)
        for position, bin_idx, class_idx, n in (
            self._binned(df).groupBy("position", "bin", "class").count().collect()
        ):
            joint_counts[position][bin_idx, class_idx] = n
        scores = [
            _mutual_information(joint_counts[position])
            for position in range(len(self.columns))
        ]
        stats = {
            name: [score, rank]
            for name, score, rank in zip(self.columns, scores, rank_scores(scores))
        }
        selected = [name for name, (_, rank) in stats.items() if rank <= self.keep]
        return SelectorModel(selected, stats, "mutual_info double, feature_rank int")

    def _binned(self, df: DataFrame) -> DataFrame:
        def get_edge_ranks(count: int) -> list[int]:
            return [(i * count - 1) // self.bins for i in range(1, self.bins)]

        class_index_sql = class_index(df, self.label, require_classes(df, self.label))
        unpivoted_df = unpivot_numeric(
            df, self.columns, f"{class_index_sql} AS class"
        ).filter("class IS NOT NULL")
        edges = np.zeros((len(self.columns), self.bins - 1))
        for position, order_stats in order_statistics(
            unpivoted_df, get_edge_ranks
        ).items():
            edges[position] = [
                order_stats.at[rank] for rank in get_edge_ranks(order_stats.count)
            ]
        bin_index_sql = sql.total(
            [
                f"CAST(value > {sql.literal_at(edge, 'position')} AS INT)"
                for edge in edges.T
            ]
        )
        return unpivoted_df.selectExpr("position", "class", f"{bin_index_sql} AS bin")


def _mutual_information(joint_counts: Mapping[tuple[int, int], int]) -> float:
    bin_counts, class_counts = Counter(), Counter()
    for (bin_idx, class_idx), n in joint_counts.items():
        bin_counts[bin_idx] += n
        class_counts[class_idx] += n
    n_rows = bin_counts.total()
    return math.fsum(
        n / n_rows * math.log(n * n_rows / (bin_counts[b] * class_counts[c]))
        for (b, c), n in joint_counts.items()
    )


@dataclass
class RecursiveSelector(EstimatorStep):
    """Runs recursive feature elimination with logistic regression on standardised columns until `keep` remain.

    The Hessian of one fit is used to predict the next `lookahead` removals, so those rounds can be fitted in a batch.
    A speculative round is accepted only if the preceding fit confirms the predicted removal, so the result is exact.
    """

    columns: Sequence[str]
    label: str
    keep: int = MAX_FEATURES
    lookahead: int = 10

    def _fit(self, df: DataFrame) -> SelectorModel:
        removed = self._removal_order(df) if len(self.columns) > self.keep else []
        stats = {
            name: [removed.index(i) + 1 if i in removed else None]
            for i, name in enumerate(self.columns)
        }
        selected = [name for i, name in enumerate(self.columns) if i not in removed]
        return SelectorModel(selected, stats, "removed_in_round int")

    def _removal_order(self, df: DataFrame) -> list[int]:
        n_rounds = len(self.columns) - self.keep
        with logistic_batch(df, self.columns, self.label) as batch:
            model = batch.regression(standardize=True)
            batch.solve([model])
            removed = [_weakest_feature_index(model, [])]
            while len(removed) < n_rounds:
                predicted_removals, lookahead_models = list(removed), [model]
                for _ in range(min(self.lookahead, n_rounds - len(removed))):
                    lookahead_models.append(
                        lookahead_models[-1].without(predicted_removals[-1])
                    )
                    predicted_removals.append(
                        _weakest_feature_index(lookahead_models[-1], predicted_removals)
                    )
                batch.solve(lookahead_models)
                for model in lookahead_models[1:]:
                    removed.append(_weakest_feature_index(model, removed))
                    if removed != predicted_removals[: len(removed)]:
                        break
        return removed


def _weakest_feature_index(regression: Regression, removed: Sequence[int]) -> int:
    # Round so that weights differing only by solver error are tied; argmin then picks the earlier column.
    importances = np.abs(regression.standardized_weights()).round(9)
    importances[list(removed)] = np.inf
    return int(importances.argmin())


@dataclass
class LassoSelector(EstimatorStep):
    """Selects the columns with a non-negligible standardised weight in an L1-regularised logistic regression."""

    columns: Sequence[str]
    label: str
    penalty: float = 0.01
    smallest_weight: float = 1e-5

    def _fit(self, df: DataFrame) -> SelectorModel:
        training_set = TrainingSet.of(df, self.columns, self.label)
        spec = ModelSpec(
            LOGISTIC_REGRESSION,
            {"standardize": True, "regParam": self.penalty, "elasticNetParam": 1.0},
        )
        weights = np.multiply(
            train(spec, training_set).weights, training_set.deviations
        ).tolist()
        selected = [
            name
            for name, weight in zip(self.columns, weights)
            if abs(weight) > self.smallest_weight
        ]
        return SelectorModel(
            selected,
            {name: [weight] for name, weight in zip(self.columns, weights)},
            "weight double",
        )
