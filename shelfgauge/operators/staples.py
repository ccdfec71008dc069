"""Classify products as basket staples and extract their brands.

Matching rules and brand lists are analyst-maintained tables. They are applied once per product,
never per price observation.
"""

from functools import partial

from pyspark.sql import DataFrame

from shelfgauge.functions.sql import exprs, literal
from shelfgauge.functions.text import first_word, strip_whitespace, title_case
from shelfgauge.operators.joins import lookup
from shelfgauge.operators.observations import (
    get_product_catalogue,
    hot_products,
    join_fact_dimensions,
)
from shelfgauge.sources.scratch import coalesce_if_tiny
from shelfgauge.sources.warehouse import Warehouse

# Rule sets in basket_rules: strict has many exclusions, broad has few, piece excludes bulk packs.
STRICT, BROAD, PIECE = "strict", "broad", "piece"
# Brand lists in brand_terms.
SHORT_LIST, LONG_LIST = "short", "long"

# Generic product descriptors to skip when inferring a brand from the name.
DESCRIPTIVE_WORDS = (
    "FORTIFIED",
    "WHITE",
    "UHT",
    "LONG",
    "LIFE",
    "NON-AROMATIC",
    "COOKING",
    "TEA",
    "LEAVES",
)

# Longer brand lists are joined instead of being compiled into a CASE expression.
MAX_COMPILED_TERMS = 256
_TERM_PREFIX_LENGTH = 4

# SQL predicate: the lower-cased name_key satisfies the keyword conditions of `rule`.
WORD_MATCH_CONDITION = """forall(rule.all_words, word -> contains(name_key, word))
    AND (size(rule.any_words) = 0 OR exists(rule.any_words, word -> contains(name_key, word)))
    AND NOT exists(rule.no_words, word -> contains(name_key, word))"""


def match_items(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each product the item of its first matching rule in each rule set."""
    first_match_expr = "explode(slice(rules, 1, 1).item_name) AS item_name"
    return find_matching_rules(products, rules).selectExpr(
        "* EXCEPT (rules)", first_match_expr
    )


def find_matching_rules(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the matching `rules` per product and rule set, in precedence order (may be empty).

    An equi-join on pack size limits each product to the rules for its own quantity and unit.
    """
    rules_by_pack_size = (
        coalesce_if_tiny(rules)
        .selectExpr("*", "explode(array_distinct(units)) AS unit_key")
        .groupBy("quantity", "unit_key", "rule_set")
        .agg(
            *exprs(
                """sort_array(collect_list(
                    struct(rule_id, item_name, all_words, any_words, no_words))) AS candidates"""
            )
        )
    )
    normalised_products = products.selectExpr(
        "product_id",
        "product_name",
        "quantity",
        f"lower({strip_whitespace('unit')}) AS unit_key",
        "lower(product_name) AS name_key",
    )
    candidates = lookup(
        normalised_products,
        rules_by_pack_size,
        ["quantity", "unit_key"],
        spread_by="product_id",
        bound=rules,
    )
    matching_rules_expr = f"filter(candidates, rule -> {WORD_MATCH_CONDITION}) AS rules"
    return candidates.selectExpr(
        "product_id", "rule_set", "product_name", matching_rules_expr
    )


def with_brand(
    products: DataFrame, terms: DataFrame, brand_list: str, column: str = "brand"
) -> DataFrame:
    """Add each product's brand: the first listed term in its name, falling back to the first word.

    With the 'long' list, the fallback skips descriptive and very short words where possible.
    """
    brand_terms = terms.where(f"brand_list = {literal(brand_list)}").selectExpr(
        "term_id", "term", f"{title_case('term')} AS listed_brand"
    )
    normalised_products = products.selectExpr("*", "upper(product_name) AS upper_name")
    fallback_expr = first_word("upper_name")
    if brand_list == LONG_LIST:
        brand_word_expr = first_word(
            "upper_name", min_length=3, other_than=DESCRIPTIVE_WORDS
        )
        fallback_expr = f"coalesce({brand_word_expr}, {fallback_expr})"
    return _with_listed_brand(normalised_products, brand_terms).selectExpr(
        "* EXCEPT (upper_name, listed_brand)",
        f"coalesce(listed_brand, {title_case(fallback_expr)}, 'Unknown') AS {column}",
    )


def _with_listed_brand(products: DataFrame, brand_terms: DataFrame) -> DataFrame:
    """Add listed_brand from the lowest-id term found in upper_name, or null if none matches."""
    term_rows = sorted(brand_terms.take(MAX_COMPILED_TERMS + 1))
    if len(term_rows) <= MAX_COMPILED_TERMS:
        when_clauses = " ".join(
            f"WHEN contains(upper_name, {literal(term)}) THEN {literal(brand)}"
            for _, term, brand in term_rows
        )
        brand_match = f"CASE {when_clauses} END" if when_clauses else "string(NULL)"
        return products.selectExpr("*", f"{brand_match} AS listed_brand")
    agg_exprs = exprs("min_by(listed_brand, term_id) AS listed_brand")
    brand_match = (
        find_contained_terms(products, brand_terms)
        .groupBy("product_id")
        .agg(*agg_exprs)
    )
    return products.join(brand_match, "product_id", "left")


def find_contained_terms(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair each product_id with the `terms` rows whose term occurs in its upper-cased name.

    A name can only contain a term if it contains the term's prefix. This allows an equi-join of
    prefixes to the name's character n-grams, followed by a full substring check.
    """
    prefixed_terms = terms.selectExpr(
        "*", f"left(term, {_TERM_PREFIX_LENGTH}) AS anchor"
    )
    (prefix_lengths,) = prefixed_terms.selectExpr("collect_set(length(anchor))").first()
    ngrams_expr = f"""array_distinct(flatten(transform(array({", ".join(map(str, prefix_lengths or [1]))}),
        size -> transform(sequence(1, greatest(length(upper_name), 1)),
                          start -> substring(upper_name, start, size)))))"""
    name_ngrams = products.selectExpr("product_id", "upper(product_name) AS upper_name")
    name_ngrams = name_ngrams.selectExpr("*", f"explode({ngrams_expr}) AS anchor")
    candidates = lookup(name_ngrams, prefixed_terms, ["anchor"], spread_by="product_id")
    return candidates.where("contains(upper_name, term)").drop("anchor", "upper_name")


def get_staple_products(
    warehouse: Warehouse,
    rule_set: str,
    brand_list: str | None = None,
    *,
    names: bool = False,
) -> DataFrame:
    """Return product_id and item_name for staple products, plus brand if `brand_list` is given.

    Omitting `names` keeps the result small enough to broadcast for much larger catalogues.
    """
    rules = warehouse["basket_rules"].where(f"rule_set = {literal(rule_set)}")
    staples = match_items(warehouse["dim_products"], rules)
    if brand_list:
        staples = with_brand(staples, warehouse["brand_terms"], brand_list)
    return (
        staples.drop("rule_set") if names else staples.drop("rule_set", "product_name")
    )


def with_price_range(staples: DataFrame, items: DataFrame) -> DataFrame:
    """Filter to products matching the basket's `items` and add their plausible price bounds."""
    price_ranges = items.selectExpr(
        "item_name", "min_price AS lowest_plausible", "max_price AS highest_plausible"
    )
    return lookup(staples, price_ranges, ["item_name"], spread_by="product_id")


def with_range_check(facts: DataFrame) -> DataFrame:
    """Add range_check to staple facts: -1 below the plausible range, 0 within it, 1 above."""
    return facts.selectExpr(
        "*",
        """CASE WHEN price < lowest_plausible THEN -1
                WHEN price > highest_plausible THEN 1 ELSE 0 END AS range_check""",
    )


def filter_in_price_range(df: DataFrame) -> DataFrame:
    """Return the fact or summary rows that are within their item's price range."""
    return df.where("range_check = 0")


def get_range_checked_facts(
    warehouse: Warehouse, rule_set: str, *, brands: bool = False, names: bool = False
) -> DataFrame:
    """Return all staple facts with range_check and, optionally, short-list brand and name."""
    staples = get_staple_products(
        warehouse, rule_set, SHORT_LIST if brands else None, names=names
    )
    return with_range_check(
        get_facts_for_products(
            warehouse, with_price_range(staples, warehouse["basket_items"])
        )
    )


def get_basket_facts(
    warehouse: Warehouse, rule_set: str, *, brands: bool = False, names: bool = False
) -> DataFrame:
    """Return the facts used to price baskets: the in-range rows of `get_range_checked_facts`."""
    return filter_in_price_range(
        get_range_checked_facts(warehouse, rule_set, brands=brands, names=names)
    )


def get_single_pack_facts(warehouse: Warehouse) -> DataFrame:
    """Return single-pack facts with positive prices and long-list brands, for brand analysis."""
    staples = get_staple_products(warehouse, PIECE, LONG_LIST)
    facts = get_facts_for_products(warehouse, staples).where("price > 0")
    return facts.selectExpr(
        "price_id", "price_date", "store_name", *staples.columns, "price"
    )


def with_product_names(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join product_name onto facts selected for output, placing it after product_id."""
    get_hot_key_shares = partial(hot_products, warehouse)
    catalogue = get_product_catalogue(warehouse)
    columns = list(facts.columns)
    columns.insert(columns.index("product_id") + 1, "product_name")
    joined = lookup(
        facts,
        catalogue,
        ["product_id"],
        spread_by="price_id",
        known_shares=get_hot_key_shares,
    )
    return joined.select(columns)


def get_facts_for_products(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Return the facts for `products`, joined with their date, store and product columns."""
    return lookup(
        join_fact_dimensions(warehouse),
        products,
        ["product_id"],
        spread_by="price_id",
        bound=get_product_catalogue(warehouse),
        remeasure=True,
        known_shares=partial(hot_products, warehouse),
    )


def build_price_range_report(summary: DataFrame, items: DataFrame) -> DataFrame:
    """Report range check results per basket item from a summary with item_name and range_check."""
    count_conditions = {
        "matched": "true",
        "too_low": "range_check < 0",
        "too_high": "range_check > 0",
        "kept": "range_check = 0",
    }
    totals = summary.groupBy("item_name").agg(
        *exprs(
            *(
                f"sum(IF({condition}, observations, 0)) AS {name}"
                for name, condition in count_conditions.items()
            ),
            "sum(total_price) FILTER (WHERE range_check = 0) AS kept_total",
        )
    )
    return items.join(totals, "item_name", "left").selectExpr(
        "item_name",
        "item_code",
        "pack_size",
        *(f"coalesce({name}, 0) AS {name}" for name in count_conditions),
        "kept_total / kept AS avg_kept_price",
    )
