"""Pack sizes in base units, and staple prices per kilogram, litre or piece."""

import re

from pyspark.sql import DataFrame

from shelfgauge.functions.numbers import EPSILON, snap_to_zero, percent
from shelfgauge.functions.sql import exprs, literal
from shelfgauge.functions.text import strip_whitespace
from shelfgauge.operators.joins import can_broadcast, lookup
from shelfgauge.operators.staples import WORD_MATCH_CONDITION

_POSITIVE_NUMBER = r"(?<![0-9.,])(?=[0-9.]*[1-9])([0-9]++(?:\.[0-9]++)?)"


def with_base_size(
    df: DataFrame, unit_factors: DataFrame, spread_by: str | None
) -> DataFrame:
    """Add base_unit and base_quantity from unit and quantity, or null if not convertible."""
    unit_expr = f"IF(quantity > 0 AND NOT isnan(quantity), lower({strip_whitespace('unit')}), NULL)"
    normalized = df.selectExpr("*", f"{unit_expr} AS unit_text")
    joined = lookup(
        normalized, unit_factors, ["unit_text"], "left", spread_by=spread_by
    )
    size_expr = "quantity * factor AS base_quantity"
    return joined.selectExpr("* EXCEPT (unit_text, factor)", size_expr)


def extract_product_sizes(products: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Extract each product's size from its columns, falling back to the last size in its name."""
    if not can_broadcast(unit_factors):
        raise ValueError("unit_factors has too many spellings to search names for them")
    unit_aliases = sorted(
        (row.unit_text for row in unit_factors.collect()), key=len, reverse=True
    )
    unit_pattern = "|".join(map(re.escape, unit_aliases)) or "(?!)"
    size_pattern = literal(rf"(?s)\A.*{_POSITIVE_NUMBER} ?({unit_pattern})(?![a-z0-9])")
    name_expr = "IF(base_unit IS NULL, lower(product_name), NULL)"
    quantity, unit = (
        f"nullif(regexp_extract({name_expr}, {size_pattern}, {n}), '')" for n in (1, 2)
    )
    parsed = with_base_size(products, unit_factors, "product_id").selectExpr(
        "product_id",
        "product_name",
        "base_unit IS NOT NULL AS has_size",
        f"IF(has_size, quantity, double({quantity})) AS quantity",
        f"IF(has_size, unit, {unit}) AS unit",
    )
    return with_base_size(parsed, unit_factors, "product_id").selectExpr(
        "product_id",
        "product_name",
        "IF(has_size, 'columns', IF(base_unit IS NULL, 'none', 'name')) AS size_source",
        "base_unit",
        "base_quantity",
    )


def match_staples_any_size(
    products: DataFrame, rules: DataFrame, unit_factors: DataFrame
) -> DataFrame:
    """Match each product to its first rule by keywords and base unit, returning both sizes."""
    sized_rules = with_base_size(
        rules.selectExpr("*", "get(units, 0) AS unit"), unit_factors, None
    )
    fields = (
        "rule_id, item_name, base_quantity AS rule_size, all_words, any_words, no_words"
    )
    candidates = exprs(f"sort_array(collect_list(struct({fields}))) AS candidates")
    rules_by_unit = sized_rules.groupBy("base_unit").agg(*candidates)
    sized_products = with_base_size(products, unit_factors, "product_id")
    joined = lookup(
        sized_products,
        rules_by_unit,
        ["base_unit"],
        spread_by="product_id",
        bound=rules,
    )
    first_match = f"explode(slice(filter(candidates, rule -> {WORD_MATCH_CONDITION}), 1, 1)) AS fit"
    return (
        joined.selectExpr("*", "lower(product_name) AS name_key")
        .selectExpr("product_id", "base_unit", "base_quantity AS size", first_match)
        .selectExpr("* EXCEPT (fit)", "fit.item_name", "fit.rule_size")
    )


def compute_unit_prices(facts: DataFrame) -> DataFrame:
    """Aggregate the unit prices of matched staples by item, base unit and store.

    A price is included only if it is within the plausible range when scaled to the rule's size.
    """
    in_range = f"BETWEEN lowest_plausible - {EPSILON} AND highest_plausible + {EPSILON}"
    cheapest = (
        "min(avg_unit_price) OVER (PARTITION BY item_name, base_unit) AS cheapest"
    )
    premium = snap_to_zero(percent("avg_unit_price - cheapest", "cheapest"))
    return (
        facts.where(f"price / size * rule_size {in_range}")
        .groupBy("item_name", "base_unit", "store_name")
        .agg(
            *exprs(
                "count(*) AS observations",
                "count_if(abs(size - rule_size) > 1e-9) AS other_sizes",
                "avg(price / size) AS avg_unit_price",
                "min(price / size) AS min_unit_price",
            )
        )
        .selectExpr("*", cheapest)
        .selectExpr("* EXCEPT (cheapest)", f"{premium} AS premium_pct")
    )
