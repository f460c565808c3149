"""Iterative proportional fitting (raking) of token weights to marginal targets.

A *cell* is one combination of dimension values, such as a source, a language and a topic. Each
sweep rescales the cell weights to match each dimension's targets in turn, and sweeps repeat until
convergence. A cell's sampling probability is its weight divided by its token count, capped at 1.

Small cell tables are raked in memory on the driver. Larger ones (e.g. when every web host is a
source) run the same sweeps as Spark jobs and produce the same probabilities.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, try_divide, when, zeroifnull

from arbordex.operators.joins import join_lookup
from arbordex.storage.workspace import materialize, materialize_step

log = logging.getLogger(__name__)

# Target share per value, or an exponent applied to the observed shares (0 makes them uniform).
Target = Mapping[object, float] | float

_MAX_SCALE = 1e12


@dataclass(frozen=True)
class Raking:
    """Raking solver that iterates until each marginal's error is within `tolerance` * total tokens.

    If the targets are jointly infeasible, it stops after `max_sweeps` and logs the residual error.
    The last dimension then has the closest fit. Tables with up to `local_cells` cells are raked on
    the driver, which does not affect the result.
    """

    tolerance: float = 1e-9
    max_sweeps: int = 1000
    local_cells: int = 1_000_000

    def calibrate(
        self, cells: DataFrame, targets: Mapping[str, Target], token_share: float
    ) -> DataFrame:
        """Add a `probability` column to `cells` (the dimension columns in `targets`, n_tokens)."""
        local_table = cells.limit(self.local_cells + 1).toArrow()
        if local_table.num_rows > self.local_cells:
            step = partial(self._calibrate_table, cells, targets, token_share)
            return materialize_step(cells.sparkSession, step)
        local_table = local_table.sort_by(
            [(dimension, "ascending") for dimension in targets]
        )
        token_counts = local_table["n_tokens"].to_numpy().astype(np.float64)
        codes, target_totals = [], []
        for dimension, target in targets.items():
            values = pc.unique(local_table[dimension])
            codes.append(pc.index_in(local_table[dimension], values).to_numpy())
            available = np.bincount(codes[-1], token_counts)
            if isinstance(target, Mapping):
                shares = np.array(
                    [target.get(value, 0) for value in values.to_pylist()], float
                )
            else:
                shares = available**target
            target_totals.append(
                compute_feasible_targets(
                    shares, available, token_share * token_counts.sum()
                )
            )
        probabilities = pa.array(self.rake(token_counts, codes, target_totals))
        return cells.sparkSession.createDataFrame(
            local_table.append_column("probability", probabilities)
        )

    def rake(
        self,
        token_counts: np.ndarray,
        codes: Sequence[np.ndarray],
        targets: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Fit per-cell sampling probabilities so the marginal token totals match `targets`."""

        def compute_totals(cell_codes: np.ndarray) -> np.ndarray:
            return np.bincount(cell_codes, token_counts * np.minimum(scales, 1))

        scales, residual = np.ones(len(token_counts)), np.inf
        for _ in range(self.max_sweeps):
            for cell_codes, target in zip(codes, targets):
                totals = compute_totals(cell_codes)
                factors = np.divide(
                    target, totals, out=np.zeros(len(target)), where=totals > 0
                )
                scales = np.minimum(scales * factors[cell_codes], _MAX_SCALE)
            residual = max(
                np.abs(compute_totals(dim_codes) - target).sum()
                for dim_codes, target in zip(codes, targets)
            )
            if residual <= self.tolerance * token_counts.sum():
                break
        else:
            _log_conflict(residual, token_counts.sum())
        return np.minimum(scales, 1)

    def _calibrate_table(
        self, cells: DataFrame, targets: Mapping[str, Target], token_share: float
    ) -> DataFrame:
        scaled = materialize(
            cells.select(struct("*").alias("cell"), lit(1.0).alias("scale"))
        )
        n_tokens = scaled.agg(F.sum("cell.n_tokens")).first()[0]
        margins = [
            _Margin.of(scaled, dimension, target, token_share * n_tokens)
            for dimension, target in targets.items()
        ]
        residual = np.inf
        for _ in range(self.max_sweeps):
            scaled = materialize_step(
                cells.sparkSession, partial(_run_sweep, scaled, margins)
            )
            residual = max(margin.gap(scaled) for margin in margins)
            if residual <= self.tolerance * n_tokens:
                break
        else:
            _log_conflict(residual, n_tokens)
        return scaled.select("cell.*", _probability().alias("probability"))


def compute_feasible_targets(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` in proportion to `shares`, capping each target at its available tokens."""
    targets = np.zeros(len(shares))
    is_active = shares > 0
    while is_active.any():
        remaining_budget = budget - targets[~is_active].sum()
        targets[is_active] = (
            remaining_budget * shares[is_active] / shares[is_active].sum()
        )
        is_capped = targets > available
        if not is_capped.any():
            break
        targets[is_capped] = available[is_capped]
        is_active &= ~is_capped
    return targets


@dataclass(frozen=True)
class _Margin:
    """One dimension of a (cell, scale) DataFrame: its grouping key and target tokens per value."""

    value: Column
    wanted: DataFrame

    @classmethod
    def of(
        cls, scaled: DataFrame, dimension: str, target: Target, budget: float
    ) -> "_Margin":
        # Wrap the join key in a struct to make it null-safe: null struct fields compare equal.
        value = struct(col("cell")[dimension].alias(dimension)).alias("value")
        totals = scaled.groupBy(value).agg(F.sum("cell.n_tokens").alias("available"))
        if isinstance(target, Mapping):
            schema = totals.select("value").schema.toNullable().add("share", "double")
            rows = [((category,), float(share)) for category, share in target.items()]
            totals = totals.join(
                scaled.sparkSession.createDataFrame(rows, schema), "value", "left"
            )
        else:
            totals = totals.withColumn("share", F.pow("available", lit(target)))
        return cls(
            value,
            _compute_feasible_targets_df(
                materialize(totals.fillna({"share": 0.0})), budget
            ),
        )

    def fit(self, scaled: DataFrame) -> DataFrame:
        """Rescale the cells to match this dimension's target token totals."""
        factor = zeroifnull(try_divide("wanted", "reached")).alias("factor")
        factors = materialize(self._totals(scaled).select("value", factor))
        scale = least(col("scale") * col("factor"), lit(_MAX_SCALE)).alias("scale")
        return join_lookup(scaled.select("*", self.value), factors, ["value"]).select(
            "cell", scale
        )

    def gap(self, scaled: DataFrame) -> float:
        """Return the sum of absolute differences between the current and target token totals."""
        return (
            self._totals(scaled)
            .agg(F.sum(F.abs(col("reached") - col("wanted"))))
            .first()[0]
        )

    def _totals(self, scaled: DataFrame) -> DataFrame:
        current_total = F.sum(col("cell.n_tokens") * _probability()).alias("reached")
        return scaled.groupBy(self.value).agg(current_total).join(self.wanted, "value")


def _compute_feasible_targets_df(totals: DataFrame, budget: float) -> DataFrame:
    """Compute `compute_feasible_targets` in Spark for `totals` (value, share, available).

    Uses water-filling: raises the tokens per unit of share until the budget is allocated.
    """
    share = col("share")
    available = col("available")
    rate = 0.0
    while True:
        is_capped = rate * share > available
        remaining_budget = budget - zeroifnull(F.sum(when(is_capped, available)))
        next_rate = totals.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, share)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return totals.select(
                "value", least(rate * share, available).alias("wanted")
            )
        rate = next_rate


def _run_sweep(scaled: DataFrame, margins: Sequence[_Margin]) -> DataFrame:
    for margin in margins[:-1]:
        scaled = materialize(margin.fit(scaled))
    return margins[-1].fit(scaled)


def _probability() -> Column:
    return least("scale", lit(1.0))


def _log_conflict(residual: float, n_tokens: float) -> None:
    log.warning("the targets conflict: %.0f of %d tokens are off", residual, n_tokens)
