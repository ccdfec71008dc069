"""Tests for matching products to staples and brands."""

from shelfgauge.operators import staples
from shelfgauge.plans import baskets, brands
from tests.helpers import assert_matches_plain_sql, to_sorted_tuples, write_table
from tests.samples import write_definitions


def write_catalogue(location, products: list[tuple]) -> str:
    columns = ("product_name", "unit", "quantity")
    rows = [
        {"product_id": i, **dict(zip(columns, row))} for i, row in enumerate(products)
    ]
    write_table(location, "dim_products", rows)
    write_definitions(location)
    return str(location)


def test_first_matching_rule_per_rule_set_determines_item(spark, tmp_path):
    products = [
        ("RICE with Sugar", " Kg\t", 2.0),
        ("Icing Sugar Rice Box", "kilo", 2.0),
        ("Steak", "kg", 2.0),
        ("Rice", "g", 2000.0),
        ("Rice", None, 2.0),
        ("Rice", "kg", None),
        ("Ríce", "kg", 2.0),
    ]
    matches = baskets.basket_item_match(spark, write_catalogue(tmp_path, products))
    assert to_sorted_tuples(matches, "product_id", "rule_set", "item_name") == [
        (0, "broad", "sugar"),
        (0, "piece", "sugar"),
        (0, "strict", "sugar"),
        (1, "broad", "sugar"),
        (2, "broad", "tea"),
        (2, "piece", "tea"),
    ]


def test_brand_extraction_uses_lists_and_falls_back_to_leading_words(spark, tmp_path):
    expected = {
        "New Alvo Milk": ("Alvo", "Alvo"),
        "salvo by sun hill": ("Alvo", "Sun Hill"),
        "Sun\N{NO-BREAK SPACE}Hill": ("Sun", "Sun"),
        " white UHT ab 4zen": ("White", "4Zen"),
        "non-aromatic tea": ("Non-Aromatic", "Non-Aromatic"),
        "Tea Teapot": ("Tea", "Teapot"),
        "🌾🌾 d'éLVU": ("🌾🌾", "D'Élvu"),
        " \t": ("Unknown", "Unknown"),
    }
    brands_df = brands.product_brands(
        spark, write_catalogue(tmp_path, [(name,) for name in expected])
    )
    rows = to_sorted_tuples(brands_df, "product_name", "short_brand", "long_brand")
    assert {name: (short, long) for name, short, long in rows} == expected


def test_brands_match_plain_sql_when_lists_exceed_compile_limit(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(staples, "MAX_COMPILED_TERMS", 0)
    assert_matches_plain_sql(
        brands.product_brands(spark, tables), "product_brands", tables
    )
