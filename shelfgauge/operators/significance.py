"""Pairwise store comparisons and statistical significance tests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfgauge.functions.numbers import snap_to_zero
from shelfgauge.functions.sql import exprs, literal, is_in
from shelfgauge.functions.statistics import (
    SIGNIFICANCE_LEVEL,
    MIN_P_VALUE,
    two_sided_p_value,
)
from shelfgauge.operators.summaries import merge_measure_exprs

STORE_A, STORE_B = "StoreA", "StoreB"


@dataclass(frozen=True)
class StorePair:
    """A pair of stores to compare. Differences are always a minus b."""

    a: str = STORE_A
    b: str = STORE_B

    def __post_init__(self):
        if self.a == self.b:
            raise ValueError(f"cannot compare {self.a} with itself")

    @property
    def either(self) -> str:
        """SQL predicate matching rows from either store."""
        return is_in("store_name", (self.a, self.b))

    @property
    def sides(self) -> dict[str, str]:
        """SQL predicates matching each store's rows, keyed by 'a' and 'b'."""
        return {
            "a": f"store_name = {literal(self.a)}",
            "b": f"store_name = {literal(self.b)}",
        }

    def each(self, agg_expr: str, prefix: str) -> list[str]:
        """Build one filtered aggregate per store, aliased `<prefix>_a` and `<prefix>_b`."""
        return [
            f"{agg_expr} FILTER (WHERE {condition}) AS {prefix}_{side}"
            for side, condition in self.sides.items()
        ]

    def cheaper(self, difference: str, tie: str | None = None) -> str:
        """Build a SQL expression naming the cheaper store. Ties give `tie`, or store b if unset."""
        return f"""CASE WHEN {difference} < 0 THEN {literal(self.a)}
            WHEN {difference} > 0 THEN {literal(self.b)}
            WHEN {difference} = 0 THEN {literal(tie or self.b)} END"""


def pivot_store_pair(
    summary: DataFrame, keys: Sequence[str], stores: StorePair
) -> DataFrame:
    """Pivot a summary on store_name into one row per `keys`.

    Each store gets n, mean, std and `parts` (its summary row count), suffixed with _a or _b.
    `difference` is mean_a minus mean_b.
    """
    agg_exprs = stores.each("count(*)", "parts")
    for side, condition in stores.sides.items():
        measures = merge_measure_exprs(condition)
        agg_exprs += [
            f"{measures['observations']} AS n_{side}",
            f"{measures['avg_price']} AS mean_{side}",
            f"{measures['std_price']} AS std_{side}",
        ]
    paired = summary.where(stores.either).groupBy(*keys).agg(*exprs(*agg_exprs))
    return paired.selectExpr("*", f"{snap_to_zero('mean_a - mean_b')} AS difference")


def with_t_test(paired: DataFrame, *, pooled: bool = True) -> DataFrame:
    """Add t_stat, dof, p_value and significant to the output of `pivot_store_pair`.

    The test is two-sided: Student's if `pooled`, otherwise Welch's. All four columns are null if
    either sample has fewer than two values or both have zero variance.
    """
    if pooled:
        dof = "double(n_a + n_b - 2)"
        variance = (
            f"try_divide((n_a - 1) * std_a * std_a + (n_b - 1) * std_b * std_b, {dof})"
        )
        se_sq_a = f"try_divide({variance}, n_a)"
        se_sq_b = f"try_divide({variance}, n_b)"
    else:
        se_sq_a = "try_divide(std_a * std_a, n_a)"
        se_sq_b = "try_divide(std_b * std_b, n_b)"
        dof = f"""try_divide(pow({se_sq_a} + {se_sq_b}, 2),
            try_divide(pow({se_sq_a}, 2), n_a - 1) + try_divide(pow({se_sq_b}, 2), n_b - 1))"""
    return (
        paired.selectExpr(
            "*",
            f"try_divide(mean_a - mean_b, sqrt({se_sq_a} + {se_sq_b})) AS t_stat",
            f"IF(t_stat IS NULL, NULL, {dof}) AS dof",
        )
        .selectExpr("*", f"{two_sided_p_value('t_stat', 'dof')} AS tail")
        .selectExpr(
            "* EXCEPT (tail)",
            f"IF(tail < {MIN_P_VALUE}, 0D, tail) AS p_value",
            f"tail < {SIGNIFICANCE_LEVEL} AS significant",
        )
    )


def with_effect_size(paired: DataFrame) -> DataFrame:
    """Add Cohen's d and its effect size label to the output of `pivot_store_pair`."""
    return paired.selectExpr(
        "*",
        "try_divide(mean_a - mean_b, sqrt((std_a * std_a + std_b * std_b) / 2)) AS cohens_d",
        """CASE WHEN abs(cohens_d) < 0.2 THEN 'Small'
                WHEN abs(cohens_d) < 0.5 THEN 'Medium'
                WHEN abs(cohens_d) >= 0.5 THEN 'Large' END AS effect""",
    )
