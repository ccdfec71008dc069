"""Price observations: the fact table joined to its dimensions.

The date, store and category dimensions are small and are joined up front. The product catalogue
grows with the data and one product may account for a third of the facts, so that join is deferred
until the output grain is known: summaries pre-aggregate by product id, and row-level queries use a
salted join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame

from shelfgauge.functions.sql import exprs, is_in
from shelfgauge.operators.joins import (
    can_broadcast,
    lookup,
    partitioned,
    probed_shares,
    estimate_shuffle_partitions,
)
from shelfgauge.operators.summaries import merge, stored_summaries, summarise
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.storage import estimated_bytes
from shelfgauge.sources.warehouse import HOT_PRODUCTS, Warehouse

FLAT_COLUMNS = (
    "price_id",
    "price_date",
    "store_name",
    "product_name",
    "category_name",
    "price",
)

_FACTS_PER_PROBE = 100

# Optional summary columns, each computed and merged with the same aggregate function.
_MIN_MAX_AGGS = {
    "first_id": ("min", "price_id"),
    "first_date": ("min", "price_date"),
    "last_date": ("max", "price_date"),
}

_fact_probe_cache: dict[tuple[int, int, int | None], dict[int, float]] = {}


@dataclass(frozen=True)
class Observations:
    """Facts whose product_id is in `products`, or denormalized rows if `products` is None.

    The catalogue in `warehouse` is an upper bound on the size of `products`; `narrowed` indicates
    that `products` has been filtered and may be much smaller.
    """

    facts: DataFrame
    products: DataFrame | None = None
    warehouse: Warehouse | None = None
    narrowed: bool = False

    def where(self, condition: str | Column) -> "Observations":
        """Filter observations by a condition on date, store or price."""
        return replace(self, facts=self.facts.where(condition))

    def where_product(self, condition: str) -> "Observations":
        """Filter observations by a product condition, evaluated once per product."""
        if self.products is None:
            return self.where(condition)
        return replace(self, products=self.products.where(condition), narrowed=True)

    def with_product_columns(self, *columns: str) -> "Observations":
        """Add columns that are computed once per product."""
        if self.products is None:
            return replace(self, facts=self.facts.selectExpr("*", *columns))
        return replace(self, products=self.products.selectExpr("*", *columns))

    def of_names(self, names: DataFrame) -> "Observations":
        """Inner join to `names` on product_name. `names` must have one row per product name."""
        if self.products is None:
            facts = lookup(
                self.facts,
                names,
                ["product_name"],
                spread_by="price_id",
                remeasure=True,
            )
            return replace(self, facts=facts)
        products = lookup(
            self.products,
            names,
            ["product_name"],
            spread_by="product_id",
            bound=self._catalogue,
            remeasure=True,
        )
        return replace(self, products=products, narrowed=True)

    def rows(self, *columns: str) -> DataFrame:
        """Return one row per observation with the given columns."""
        if self.products is None:
            return self.facts.selectExpr(*columns)
        attributes = [
            name for name in self._product_columns(columns) if name != "product_id"
        ]
        return lookup(
            self.facts,
            self.products.selectExpr("product_id", *attributes),
            ["product_id"],
            spread_by="price_id",
            bound=(
                self._catalogue
                if len(attributes) < 2
                else self.warehouse["dim_products"]
            ),
            # Product names account for most of the catalogue's size.
            remeasure=self.narrowed or "product_name" not in attributes,
            known_shares=partial(hot_products, self.warehouse),
            tasks=estimate_fact_partitions(self.warehouse),
        ).selectExpr(*columns)

    def summary(self, *keys: str, extremes: Sequence[str] = ()) -> DataFrame:
        """Summarise prices by `keys`; `extremes` adds first_id, first_date or last_date."""
        partials = self.parts(*keys, extremes=extremes)
        if not self._aggregates_first(keys):
            return partials
        return merge(partials, keys, *_merge_min_max_exprs(extremes))

    def parts(self, *keys: str, extremes: Sequence[str] = ()) -> DataFrame:
        """Return a partial `summary`, possibly with several rows per key, for callers to merge."""
        extra_aggs = _min_max_exprs(extremes)
        if not self._aggregates_first(keys):
            required_columns = dict.fromkeys(
                [*keys, "price", *(_MIN_MAX_AGGS[name][1] for name in extremes)]
            )
            return summarise(self.rows(*required_columns), keys, *extra_aggs)

        # Grouping by id is cheaper than by name, and reduces a hot product to a few rows.
        attributes = self._product_columns(keys)
        fact_keys = [
            "store_id" if key == "store_name" else key
            for key in keys
            if key not in attributes
        ]
        partials = summarise(self.facts, ["product_id", *fact_keys], *extra_aggs)
        if "store_name" in keys:
            partials = lookup(
                partials,
                self.warehouse["dim_stores"],
                ["store_id"],
                spread_by="product_id",
            )
        return lookup(
            partials,
            self.products,
            ["product_id"],
            spread_by=None,
            bound=self._catalogue,
        )

    def with_name_keys(self) -> tuple["Observations", DataFrame]:
        """Return the observations with a surrogate name_key per product name, and the key mapping.

        Shuffles about as large as the fact table use the numeric key and join the name back later.
        """
        name_keys = self._catalogue.groupBy("product_name").agg(
            *exprs("min(product_id) AS name_key")
        )
        return self.of_names(name_keys), name_keys

    def product_days(self) -> DataFrame:
        """Return observations, total_price and avg_price per price_date via `sum_by_product`."""
        totals = sum_by_product(
            self.warehouse,
            self.facts,
            ["price_date"],
            observations="1L",
            total_price="price",
        )
        return totals.selectExpr("*", "total_price / observations AS avg_price")

    def products_by_namesakes(self) -> tuple[DataFrame, DataFrame]:
        """Split product ids and names into those with unique names and those with duplicates."""
        products = self.products.select("product_id", "product_name").dropna()
        name_counts = products.groupBy("product_name").agg(
            *exprs("min(product_id) AS product_id", "count(*) AS ids")
        )
        duplicate_names = name_counts.where("ids > 1").select("product_name")
        return name_counts.where("ids = 1").drop("ids"), lookup(
            products,
            duplicate_names,
            ["product_name"],
            spread_by="product_id",
            bound=self._catalogue,
        )

    def map_product_series(
        self, transform: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to each product name's daily avg_price series and add product_name.

        `transform` receives the daily rows and the series keys, and must preserve those keys. If
        `estimate_fact_partitions` returns a count, the rows arrive partitioned by the keys into
        that many partitions.
        """
        num_partitions = estimate_fact_partitions(self.warehouse)
        if num_partitions is None and can_broadcast(self._catalogue):
            keyed, name_keys = self.with_name_keys()
            result = transform(keyed.summary("name_key", "price_date"), ["name_key"])
            return name_keys.join(result, "name_key").drop("name_key")

        # The joins, daily means and series reuse one shuffle by id; only duplicate names reshuffle.
        # Each partition has few products, so a shuffle hash join avoids sorting their daily rows.
        daily = self.product_days()
        join_keys = ["product_id"]
        unique, duplicates = (
            df.hint("shuffle_hash") for df in self.products_by_namesakes()
        )
        unique_result = transform(daily.join(unique, join_keys, "left_semi"), join_keys)
        unique_result = lookup(
            unique_result,
            unique,
            join_keys,
            spread_by=None,
            bound=self._catalogue,
            tasks=num_partitions,
        )
        keys = ("product_name", "price_date")
        daily_by_name = partitioned(
            daily.join(duplicates, join_keys), keys, num_partitions
        ).groupBy(*keys)
        daily_by_name = daily_by_name.agg(
            *exprs("sum(total_price) / sum(observations) AS avg_price")
        )
        duplicate_result = transform(
            partitioned(daily_by_name, ["product_name"], num_partitions),
            ["product_name"],
        )
        return unique_result.select(duplicate_result.columns).union(duplicate_result)

    def stored_summaries(
        self, *grains: Sequence[str], extremes: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Materialize one `summary` per grain in a single pass, joining product names last."""
        id_grains = [self._by_id(grain) for grain in grains]
        measure_columns = ("price", *(_MIN_MAX_AGGS[name][1] for name in extremes))
        df = self.rows(
            *dict.fromkeys(
                name for names in (*id_grains, measure_columns) for name in names
            )
        )
        summaries = stored_summaries(df, *id_grains, extra=_min_max_exprs(extremes))
        for i, grain in enumerate(grains):
            if id_grains[i] != list(grain):
                partials = summaries[i]
                size_bound = self._catalogue
                joined = lookup(
                    partials,
                    self.products,
                    ["product_id"],
                    spread_by=None,
                    bound=size_bound,
                )
                summaries[i] = materialize(
                    merge(joined, grain, *_merge_min_max_exprs(extremes)), "summary"
                )
        return summaries

    def is_empty(self) -> bool:
        """Return whether there are no observations, checking a few facts before the full join."""
        if self.products is None:
            return self.facts.isEmpty()
        sample = self.facts.selectExpr("product_id").take(_FACTS_PER_PROBE)
        matched = self.products.where(
            is_in("product_id", {fact.product_id for fact in sample})
        )
        return matched.isEmpty() and self.rows("price_id").isEmpty()

    @cached_property
    def _catalogue(self) -> DataFrame:
        return get_product_catalogue(self.warehouse)

    def _product_columns(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name in self.products.columns]

    def _by_id(self, keys: Sequence[str]) -> list[str]:
        if self.products is None or "product_name" not in keys:
            return list(keys)
        return [
            "product_id",
            *(key for key in keys if key not in self.products.columns),
        ]

    def _aggregates_first(self, keys: Sequence[str]) -> bool:
        # A product has about one fact per store and day, so daily pre-aggregation would not help.
        if self.products is None or "price_date" in keys:
            return False
        return "product_name" in keys or not can_broadcast(self._catalogue)


def _min_max_exprs(extremes: Sequence[str]) -> list[str]:
    return [
        f"{_MIN_MAX_AGGS[name][0]}({_MIN_MAX_AGGS[name][1]}) AS {name}"
        for name in extremes
    ]


def _merge_min_max_exprs(extremes: Sequence[str]) -> list[str]:
    return [f"{_MIN_MAX_AGGS[name][0]}({name}) AS {name}" for name in extremes]


def hot_products(warehouse: Warehouse) -> dict[int, float]:
    """Return `hot_key_shares` for the facts' product ids, from load metadata or a cached probe."""
    if (recorded_shares := warehouse.snapshot.properties.get(HOT_PRODUCTS)) is not None:
        return {int(key): share for key, share in recorded_shares.items()}
    facts = warehouse["fact_prices"]
    num_partitions = estimate_fact_partitions(warehouse)
    cache_key = (facts.semanticHash(), estimated_bytes(facts), num_partitions)
    if cache_key not in _fact_probe_cache:
        _fact_probe_cache[cache_key] = probed_shares(
            facts, ["product_id"], "price_id", num_partitions
        )
    return _fact_probe_cache[cache_key]


def estimate_fact_partitions(warehouse: Warehouse) -> int | None:
    """Estimate the shuffle partition count for joining the facts to the product dimension."""
    return estimate_shuffle_partitions(
        warehouse["fact_prices"], warehouse["dim_products"]
    )


def sum_by_product(
    warehouse: Warehouse, facts: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Sum `measures` by product_id and `keys` over `facts` from the warehouse.

    The result is partitioned by product_id using `estimate_fact_partitions`, so joining to products
    or grouping by product needs no further shuffle. Only hot products are pre-aggregated: the rest
    have about one fact per store and day, so aggregating before the shuffle would save little.
    """
    is_hot = is_in("xxhash64(product_id)", hot_products(warehouse))
    keys = ("product_id", *keys)
    sums = exprs(*(f"sum({name}) AS {name}" for name in measures))
    projected = facts.selectExpr(
        *keys, *(f"{value} AS {name}" for name, value in measures.items())
    )
    partials = (
        projected.where(is_hot)
        .groupBy(*keys)
        .agg(*sums)
        .union(projected.where(f"NOT ({is_hot})"))
    )
    return (
        partitioned(partials, ["product_id"], estimate_fact_partitions(warehouse))
        .groupBy(*keys)
        .agg(*sums)
    )


def get_product_catalogue(warehouse: Warehouse) -> DataFrame:
    """Return all product ids and names, used as the size bound for any per-product DataFrame."""
    return warehouse["dim_products"].selectExpr("product_id", "product_name")


def join_fact_dimensions(warehouse: Warehouse, *, dated: bool = True) -> DataFrame:
    """Inner join the facts to the store dimension and, if `dated`, the date dimension."""
    facts = warehouse["fact_prices"]
    facts = lookup(facts, warehouse["dim_stores"], ["store_id"], spread_by="price_id")
    if dated:
        facts = lookup(facts, warehouse["dim_dates"], ["date_id"], spread_by="price_id")
    return facts


def with_category_names(warehouse: Warehouse) -> DataFrame:
    """Return products with their category_name, which is null if the category is unknown."""
    products = warehouse["dim_products"]
    categories = warehouse["dim_categories"]
    return lookup(products, categories, ["category_id"], "left", spread_by="product_id")


def get_all_prices(
    warehouse: Warehouse, *, dated: bool = True, categories: bool = True
) -> Observations:
    """Return all facts with a known store, product and date, regardless of price.

    If `dated` or `categories` is False, that dimension is neither read nor joined.
    """
    products = (
        with_category_names(warehouse) if categories else warehouse["dim_products"]
    )
    return Observations(
        join_fact_dimensions(warehouse, dated=dated), products, warehouse
    )


def get_shelf_prices(warehouse: Warehouse) -> Observations:
    """Return observations valid for statistics: a positive price and a non-null category_name."""
    return Observations(
        join_fact_dimensions(warehouse).where("price > 0"),
        with_category_names(warehouse).where("category_name IS NOT NULL"),
        warehouse,
    )


def summarise_by_store_day(warehouse: Warehouse) -> DataFrame:
    """Summarise all facts by date and store, then join to get price_date and store_name."""
    totals = summarise(warehouse["fact_prices"], ["date_id", "store_id"])
    dated = lookup(totals, warehouse["dim_dates"], ["date_id"], spread_by="store_id")
    return lookup(dated, warehouse["dim_stores"], ["store_id"], spread_by="date_id")
