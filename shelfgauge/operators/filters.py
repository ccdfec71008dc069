"""Filters for dashboards and drill-downs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from shelfgauge.functions.sql import literal, is_in
from shelfgauge.operators.observations import Observations
from shelfgauge.sources.warehouse import Warehouse

# Sentinel value that disables the store or category filter.
ALL = "All"


@dataclass(frozen=True)
class PriceFilter:
    """Filter criteria for price observations. Ranges are inclusive; None means unbounded.

    `name_pattern` is a case-insensitive, unanchored Java regular expression.
    """

    first_date: date | None = None
    last_date: date | None = None
    store: str = ALL
    category: str = ALL
    name_pattern: str | None = None
    min_price: float | None = None
    max_price: float | None = None

    def prune(self, warehouse: Warehouse) -> Warehouse:
        """Restrict the warehouse to the date range so that other dates are not scanned."""
        predicates = _range_predicates("price_date", self.first_date, self.last_date)
        if not predicates:
            return warehouse
        return warehouse.on_dates(
            warehouse["dim_dates"].where(" AND ".join(predicates))
        )

    def apply(self, observations: Observations) -> Observations:
        """Return the observations that match all filters."""
        fact_predicates = [
            *_range_predicates("price_date", self.first_date, self.last_date),
            *_range_predicates("price", self.min_price, self.max_price),
            *_equality_predicates("store_name", self.store),
        ]
        product_predicates = _equality_predicates("category_name", self.category)
        if self.name_pattern:
            product_predicates.append(
                f"product_name RLIKE {literal('(?iu)' + self.name_pattern)}"
            )
        if fact_predicates:
            observations = observations.where(" AND ".join(fact_predicates))
        if product_predicates:
            observations = observations.where_product(" AND ".join(product_predicates))
        return observations


@dataclass(frozen=True)
class BasketFilter:
    """Date and basket item filter. Includes `items` (all if empty) and excludes `without`."""

    first_date: date | None = None
    last_date: date | None = None
    items: Sequence[str] = ()
    without: Sequence[str] = ()

    def prune(self, warehouse: Warehouse) -> Warehouse:
        """Restrict the warehouse to the selected dates and basket items."""
        is_included = is_in("item_name", self.items) if self.items else "true"
        is_excluded = is_in("item_name", self.without)
        items = warehouse["basket_items"].where(f"{is_included} AND NOT {is_excluded}")
        date_filter = PriceFilter(self.first_date, self.last_date)
        return date_filter.prune(warehouse).with_tables(basket_items=items)


def _range_predicates(
    column: str, low: date | float | None, high: date | float | None
) -> list[str]:
    bounds = ((">=", low), ("<=", high))
    return [
        f"{column} {op} {literal(bound)}" for op, bound in bounds if bound is not None
    ]


def _equality_predicates(column: str, value: str) -> list[str]:
    return [] if value == ALL else [f"{column} = {literal(value)}"]
