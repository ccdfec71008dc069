"""Validate basket items, rules and brand terms against the product catalogue."""

from pyspark.sql import DataFrame

from shelfgauge.functions.sql import exprs
from shelfgauge.functions.text import strip_whitespace
from shelfgauge.operators.ranking import union_with_label
from shelfgauge.operators.staples import find_contained_terms, find_matching_rules
from shelfgauge.sources.warehouse import Warehouse


def definition_report(warehouse: Warehouse) -> DataFrame:
    """Report each definition's product match count, first-match count and status.

    The status is 'invalid' for an inverted price range, a rule for an unknown item or a blank term.
    Otherwise it is 'unused' if no product matches, 'shadowed' if an earlier definition takes
    precedence for every match, or 'ok'.
    """
    counts = (
        _match_definitions(warehouse)
        .groupBy("kind", "entry")
        .agg(*exprs("count(*) AS products_fit", "count_if(won) AS products_won"))
    )
    status = """CASE WHEN is_invalid THEN 'invalid' WHEN products_fit = 0 THEN 'unused'
                     WHEN products_won = 0 THEN 'shadowed' ELSE 'ok' END AS status"""
    definitions = (
        _list_definitions(warehouse).join(counts, ["kind", "entry"], "left").fillna(0)
    )
    return definitions.selectExpr("* EXCEPT (is_invalid)", status)


def _list_definitions(warehouse: Warehouse) -> DataFrame:
    items = warehouse["basket_items"]
    rules = warehouse["basket_rules"].join(items, "item_name", "left")
    is_blank = f"{strip_whitespace('term')} = '' AS is_invalid"
    return union_with_label(
        "kind",
        item=items.selectExpr(
            "item_name AS entry", "min_price > max_price AS is_invalid"
        ),
        rule=rules.selectExpr(
            "string(rule_id) AS entry", "min_price IS NULL AS is_invalid"
        ),
        term=warehouse["brand_terms"].selectExpr("string(term_id) AS entry", is_blank),
    )


def _match_definitions(warehouse: Warehouse) -> DataFrame:
    """Return one row per definition and matching product; `won` flags the first match."""
    products = warehouse["dim_products"]
    rules = find_matching_rules(products, warehouse["basket_rules"])
    rules = rules.selectExpr("product_id", "posexplode(rules) AS (place, rule)")
    items = rules.groupBy("product_id", "rule.item_name").agg(
        *exprs("min(place) = 0 AS won")
    )
    is_first_match = (
        "term_id = min(term_id) OVER (PARTITION BY product_id, brand_list) AS won"
    )
    terms = find_contained_terms(products, warehouse["brand_terms"])
    return union_with_label(
        "kind",
        item=items.selectExpr("item_name AS entry", "won"),
        rule=rules.selectExpr("string(rule.rule_id) AS entry", "place = 0 AS won"),
        term=terms.selectExpr("string(term_id) AS entry", is_first_match),
    )
