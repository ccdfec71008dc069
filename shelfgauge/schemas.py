"""Explicit schemas for the stored tables. Schemas are never inferred from files."""

# Sheet header -> raw table column. The stores use two header formats, and some headers differ only
# by case, so they would collide as Spark's case-insensitive column names.
SHEET_HEADERS = {
    "Name": "name_1",
    "Product_Category": "category_1",
    "Unit": "unit_1",
    "Quantity": "quantity_1",
    "Price": "price_1",
    "product_name": "name_2",
    "category": "category_2",
    "unit": "unit_2",
    "quantity": "quantity_2",
    "price": "price_2",
}
CELL_COLUMNS = tuple(SHEET_HEADERS.values())
CELL_SCHEMA = ", ".join(f"{column} STRING" for column in CELL_COLUMNS)

WAREHOUSE_TABLES = {
    "dim_stores": "store_id BIGINT, store_name STRING, created_at TIMESTAMP",
    "dim_categories": "category_id BIGINT, category_name STRING, created_at TIMESTAMP",
    "dim_dates": """
        date_id BIGINT, price_date DATE, year_no INT, month_no INT, day_no INT, quarter_no INT,
        day_of_week INT, week_of_year INT, month_name STRING, is_weekend BOOLEAN,
        created_at TIMESTAMP""",
    "dim_products": """
        product_id BIGINT, product_name STRING, category_id BIGINT, unit STRING, quantity DOUBLE,
        created_at TIMESTAMP""",
    "fact_prices": """
        price_id BIGINT, date_id BIGINT, store_id BIGINT, product_id BIGINT, price DOUBLE,
        source_file STRING, created_at TIMESTAMP""",
}

COLLECTED_TABLES = {
    "sheet_files": """
        file_id BIGINT, store_name STRING, file_name STRING, file_bytes BINARY,
        arrived_at TIMESTAMP""",
    "master_rows": f"""
        row_id BIGINT, price_date DATE, store_name STRING, source_file STRING, {CELL_SCHEMA},
        arrived_at TIMESTAMP""",
}

DEFINITION_TABLES = {
    "basket_items": """
        item_name STRING, item_code STRING, pack_size STRING, min_price DOUBLE, max_price DOUBLE""",
    "basket_rules": """
        rule_id BIGINT, rule_set STRING, item_name STRING, quantity DOUBLE, units ARRAY<STRING>,
        all_words ARRAY<STRING>, any_words ARRAY<STRING>, no_words ARRAY<STRING>""",
    "brand_terms": "term_id BIGINT, brand_list STRING, term STRING",
}

REFERENCE_TABLES = {
    "unit_factors": "unit_text STRING, base_unit STRING, factor DOUBLE",
    "official_price_index": """
        release_id BIGINT, item_code STRING, month_start DATE, index_value DOUBLE,
        published_on DATE""",
}

TABLES = WAREHOUSE_TABLES | COLLECTED_TABLES | DEFINITION_TABLES | REFERENCE_TABLES
