"""Infer a product's category from keywords it shares with categorised products."""

from pyspark.sql import DataFrame

from shelfgauge.functions.sql import exprs, literal
from shelfgauge.operators.joins import lookup

MIN_SUPPORT = 3

_WORD_PATTERN = literal(r"\p{L}+")
_DISTINCT_WORDS_EXPR = (
    f"array_distinct(regexp_extract_all(lower(product_name), {_WORD_PATTERN}, 0))"
)


def extract_category_keywords(
    products: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return each keyword's most frequent category, with its support and confidence.

    A keyword must appear in the names of at least `min_support` categorised products.
    """
    categorised = products.where("category_name IS NOT NULL")
    tokens = categorised.selectExpr(
        "category_name", f"explode({_DISTINCT_WORDS_EXPR}) AS keyword"
    )
    return (
        tokens.groupBy("keyword", "category_name")
        .count()
        .groupBy("keyword")
        .agg(
            *exprs(
                "min(struct(-count, category_name)).category_name AS category_name",
                "sum(count) AS support",
                "max(count) / sum(count) AS confidence",
            )
        )
        .where(f"support >= {literal(min_support)}")
    )


def suggest_categories(products: DataFrame, keywords: DataFrame) -> DataFrame:
    """Suggest a category for each uncategorised product from its highest-confidence keyword.

    `keywords` should be materialized. Products with no matching keyword get a null suggestion.
    """
    uncategorised = products.where("category_name IS NULL")
    keyword_expr = f"explode_outer({_DISTINCT_WORDS_EXPR}) AS keyword"
    tokens = uncategorised.selectExpr("product_id", "product_name", keyword_expr)
    sort_fields = "-confidence, -support, keyword, category_name, support, confidence"
    output_cols = (
        f"best.{name}" for name in ("category_name", "keyword", "support", "confidence")
    )
    return (
        lookup(tokens, keywords, ["keyword"], "left", spread_by="product_id")
        .groupBy("product_id", "product_name")
        .agg(
            *exprs(
                f"min(struct({sort_fields})) FILTER (WHERE support IS NOT NULL) AS best"
            )
        )
        .selectExpr("product_id", "product_name", *output_cols)
    )
