"""Predict a departing vessel's next port from historical traffic and its own earlier port calls.

There are three candidate strategies: the vessel's last destination from this port (``habit``), its previous port
(``back``), and the most common destination from this port (``popular``). The model learns which one to use based on
which candidates are available, which of them agree, and whether the vessel has been shuttling between ports.
"""

from __future__ import annotations

from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions import named, with_columns
from wakeline.models.training import FOLDS, StoredModel, tested_mean
from wakeline.operators.joins import LookupTable

CANDIDATE_STRATEGIES = ("habit", "back", "popular")


def departure_examples(voyages: DataFrame) -> DataFrame:
    """Return each voyage with lag features from its vessel's earlier voyages. A vessel has at most 48 voyages a day."""
    vessel_window = "OVER (PARTITION BY mmsi ORDER BY departure)"
    lag_features = named(
        back=f"lag(from_port) {vessel_window}",
        shuttling=f"lag(from_port, 2) {vessel_window} = from_port",
        habit="lag(to_port) OVER (PARTITION BY mmsi, from_port ORDER BY departure)",
    )
    return voyages.select("mmsi", "departure", "from_port", "to_port", *lag_features)


class NextPortModel(StoredModel):
    """Selects among ``CANDIDATE_STRATEGIES`` for :func:`departure_examples`, with ``popular`` as the baseline."""

    keys = ("mmsi", "departure")
    output = (*keys, "from_port", "to_port", "held_out", "predicted_port")
    metrics = {
        "accuracy": tested_mean("predicted_port <=> to_port"),
        "baseline_accuracy": tested_mean("popular <=> to_port"),
    }

    def _fit(self, training: DataFrame, row_count: int) -> dict[str, Any]:
        # Compute the popular candidate out-of-fold, or target leakage would inflate its training accuracy.
        traffic = training.selectExpr(
            "*", f"explode(sequence(0L, {FOLDS - 1})) AS fold"
        )
        routes = (
            traffic.filter(f"fold != pmod(mmsi, {FOLDS})")
            .groupBy("fold", "from_port", "to_port")
            .count()
        )
        popular = routes.groupBy("fold", "from_port").agg(
            *named(popular="min(struct(-count, to_port)).to_port")
        )
        popular.write.parquet(f"{self.path}/popular")

        scores = ", ".join(
            f"struct(count_if({strategy} = to_port) AS hits, '{strategy}' AS guess)"
            for strategy in CANDIDATE_STRATEGIES
        )
        best_strategies = (
            self._situated(training)
            .groupBy("situation")
            .agg(*named(trusted=f"greatest({scores}).guess"))
        )
        best_strategies.write.parquet(f"{self.path}/trusted")

        port_counts = (
            training.selectExpr("explode(array(from_port, to_port)) AS port")
            .groupBy("port")
            .count()
        )
        return {
            "busiest": [
                row.port for row in port_counts.orderBy(F.desc("count"), "port").take(2)
            ]
        }

    def _predict(
        self, examples: DataFrame, metadata: dict[str, Any] | None
    ) -> DataFrame:
        if metadata is None:
            return with_columns(
                examples, predicted_port="bigint(NULL)", popular="bigint(NULL)"
            )
        selected_port = f"CASE trusted {' '.join(f'WHEN {strategy!r} THEN {strategy}' for strategy in CANDIDATE_STRATEGIES)} END"
        fallbacks = [
            *CANDIDATE_STRATEGIES,
            *(f"nullif({port}L, from_port)" for port in metadata["busiest"]),
        ]
        joined = self._stored(examples, "trusted", ["situation"]).join(
            self._situated(examples)
        )
        return joined.select(
            *examples.columns,
            "popular",
            *named(predicted_port=f"coalesce({selected_port}, {', '.join(fallbacks)})"),
        )

    def _stored(
        self, df: DataFrame, table_name: str, join_keys: list[str]
    ) -> LookupTable:
        return LookupTable.counted(
            df.sparkSession.read.parquet(f"{self.path}/{table_name}"), join_keys
        )

    def _situated(self, examples: DataFrame) -> DataFrame:
        """Add the ``popular`` candidate and the ``situation`` join key.

        Each comparison in the key is true, false, or null if a candidate is missing.
        """
        popular = self._stored(examples, "popular", ["fold", "from_port"])
        comparisons = ", ".join(
            f"{left} = {right}" for left, right in combinations(CANDIDATE_STRATEGIES, 2)
        )
        with_candidates = popular.join(
            with_columns(examples, fold=f"pmod(mmsi, {FOLDS})")
        )
        return with_columns(
            with_candidates,
            situation=f"string(array(shuttling, back IS NULL, {comparisons}))",
        )
