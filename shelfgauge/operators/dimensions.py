"""Build dimension rows and surrogate keys from cleaned price rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfgauge.functions.dates import calendar_attributes
from shelfgauge.functions.sql import exprs
from shelfgauge.functions.text import parse_number
from shelfgauge.operators.joins import lookup
from shelfgauge.sources.scratch import coalesce_if_tiny

# Sort order that determines the earliest row in the combined master data.
MASTER_ORDER = ("price_date", "store_name", "row_id")

PRODUCT_ATTRIBUTES = ("category_name", "unit", "quantity")

# IDs reserved per write: 2^33 for each of about eight million tasks.
_ID_BLOCK = 2**56


@dataclass(frozen=True)
class IdBlock:
    """A range of unused surrogate IDs for a single write."""

    first: int = 1

    @classmethod
    def beside(cls, *used_ids: int | None) -> "IdBlock":
        """Allocate a block above the range of `used_ids`, or below it if that would overflow."""
        non_null_ids = [value for value in used_ids if value is not None] or [0]
        min_id = min(non_null_ids)
        max_id = max(non_null_ids)
        if max_id + _ID_BLOCK < 2**63:
            return cls(max_id + 1)
        if min_id - _ID_BLOCK >= -(2**63):
            return cls(min_id - _ID_BLOCK)
        raise OverflowError(
            "the ids in use span all 64 bits; rebuild the warehouse to renumber"
        )

    @property
    def next_id(self) -> str:
        """A SQL expression that generates a unique ID per row.

        Each task uses its own range, so no shuffle or count is needed. IDs are nondeterministic
        until written; read the table back before joining it.
        """
        return f"{self.first} + monotonically_increasing_id()"

    def holds(self, column: str) -> str:
        """Return a SQL predicate that checks whether the ID in `column` is in this block."""
        return f"{column} BETWEEN {self.first} AND {self.first + _ID_BLOCK - 1}"


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Return distinct dates with calendar attributes, sorted so that new IDs follow date order."""
    attributes = (
        f"{expr} AS {name}" for name, expr in calendar_attributes("price_date").items()
    )
    dates = df.selectExpr("price_date").distinct().orderBy("price_date")
    return dates.selectExpr("price_date", *attributes)


def earliest_attributes(order_by: Sequence[str]) -> list[str]:
    """Build `earliest_<attribute>` aggregates holding the first non-null value and its sort key.

    Using `min` allows map-side aggregation and lets the results be merged with later rows.
    """
    return [
        f"min(struct({', '.join(order_by)}, {name} AS value)) FILTER (WHERE {name} IS NOT NULL)"
        f" AS earliest_{name}"
        for name in PRODUCT_ATTRIBUTES
    ]


RESOLVED_ATTRIBUTE_EXPRS = (
    "earliest_category_name.value AS category_name",
    "earliest_unit.value AS unit",
    f"{parse_number('earliest_quantity.value')} AS quantity",
)


def products(df: DataFrame, order_by: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Return one row per product name with its earliest non-null attributes and `extra_aggs`."""
    by_product = df.where("product_name IS NOT NULL").groupBy("product_name")
    extra_exprs = (f"{expr} AS {name}" for name, expr in extra_aggs.items())
    return by_product.agg(
        *exprs(*earliest_attributes(order_by), *extra_exprs)
    ).selectExpr("product_name", *RESOLVED_ATTRIBUTE_EXPRS, *extra_aggs)


def with_surrogate_key(
    df: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    surrogate_key: str,
    spread_by: str | None,
) -> DataFrame:
    """Add the stored dimension's lowest `surrogate_key` per `natural_key`, or null if unmatched."""
    dim_keys = coalesce_if_tiny(dimension.selectExpr(natural_key, surrogate_key))
    lookup_df = dim_keys.groupBy(natural_key).agg(
        *exprs(f"min({surrogate_key}) AS {surrogate_key}")
    )
    return lookup(
        df, lookup_df, [natural_key], "left", spread_by=spread_by, bound=dim_keys
    )


def with_fact_keys(
    df: DataFrame,
    dim_dates: DataFrame,
    dim_stores: DataFrame,
    dim_products: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Add date_id, store_id and product_id to cleaned rows, with null for unmatched keys."""
    df = with_surrogate_key(df, dim_dates, "price_date", "date_id", spread_by)
    df = with_surrogate_key(df, dim_stores, "store_name", "store_id", spread_by)
    return with_surrogate_key(df, dim_products, "product_name", "product_id", spread_by)
