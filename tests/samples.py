"""Small test tables and files. All names, prices and data quality issues are synthetic."""

import io
import random
import zipfile
from datetime import date, timedelta
from xml.sax.saxutils import escape

from shelfgauge import schemas
from tests.helpers import write_table

LARGE_ID_BASE = 2**53
FIRST_DAY = date(2025, 12, 15)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

_STAPLES = ("maize meal", "sugar", "rice", "tea", "milk", "bean")
_BRANDS = (
    "Alvo",
    "NEW ALVO",
    "o'brel",
    "Tri-Kem",
    "4zen",
    "Élvu",
    "UHT",
    "ab",
    "Sun\xa0Hill",
)
_EDGE_CASE_NAMES = (
    "",
    " ",
    "\t\n",
    'Quote " and, comma\r\nline',
    "Emoji 🌾 Steak",
    "x" * 1500 + " MAIZE Meal",
    "Maize  Meal",
    "White Long Life Tea",
    "süß sugar",
    "Icing Sugar",
    "Foil Fat",
    "Rice 2.5Kg Bale 0 g",
    "Soda 6x500 ml, 2 large",
    "Tea 1,5kg 8 FL. OZ",
)
_PRICE_CELLS = (
    *(
        "KES 1,250.00",
        "KSH\xa0199",
        "kes 50",
        "12.5f",
        "1d",
        "inf",
        "NaN",
        "1e999",
        "-5",
        "0",
    ),
    *(
        ".5",
        "70.",
        "1e2",
        "\N{EM SPACE} 88\n",
        "KKESSH7",
        "١٢",
        "0x1F",
        "",
        "n/a",
        None,
    ),
    *("150", "155.5", "2,000"),
)
_TEXT_CELLS = ("NA", "N/A", "#N/A", "null", "None", "nan", "", " NA", None)


def make_workbook(rows: list[list], *, shared: bool = False) -> bytes:
    """Build an XLSX file with `rows` in its first worksheet, omitting cells that are None."""
    shared_strings, row_elements = [], []
    for row_number, row in enumerate(rows, 1):
        cells = []
        for column_index, value in enumerate(row):
            address = f"{chr(ord('A') + column_index)}{row_number}"
            if isinstance(value, str) and shared:
                cells.append(f'<c r="{address}" t="s"><v>{len(shared_strings)}</v></c>')
                shared_strings.append(f"<si>{_text_xml(value)}</si>")
            elif isinstance(value, str):
                cells.append(
                    f'<c r="{address}" t="inlineStr"><is>{_text_xml(value)}</is></c>'
                )
            elif value is not None:
                cells.append(f'<c r="{address}"><v>{value}</v></c>')
        row_elements.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return make_xlsx_package("".join(row_elements), "".join(shared_strings))


def make_xlsx_package(
    rows_xml: str, strings_xml: str = "", leave_out: str | None = None
) -> bytes:
    """Build an XLSX file from raw XML. Its first worksheet is sheet2.xml, not sheet1.xml."""
    parts = {
        "_rels/.rels": _relationships_xml(
            ("rId1", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Prices" sheetId="2" r:id="rId2"/>
            <sheet name="Notes" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("rId1", "worksheet", "worksheets/sheet1.xml"),
            ("rId2", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("rId3", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _worksheet_xml("<row><c><v>1</v></c></row>" * 3),
        "xl/worksheets/sheet2.xml": _worksheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            if name != leave_out:
                archive.writestr(name, xml)
    return buffer.getvalue()


def _text_xml(value: str) -> str:
    return f'<t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t>'


def _worksheet_xml(rows_xml: str) -> str:
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def _relationships_xml(*relationships: tuple[str, str, str]) -> str:
    elements_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f"<Relationships>{elements_xml}</Relationships>"


def make_sheet_file_rows(files: dict[tuple[str, str], bytes]) -> list[dict]:
    """Build sheet_files rows from file contents keyed by (store, file name)."""
    return [
        {
            "file_id": LARGE_ID_BASE + i,
            "store_name": store,
            "file_name": name,
            "file_bytes": content,
        }
        for i, ((store, name), content) in enumerate(files.items())
    ]


def write_store_folders(root, files: dict[tuple[str, str], bytes]) -> dict[str, str]:
    """Write file contents keyed by (store, file name) to one folder per store."""
    for (store, name), content in files.items():
        (root / store).mkdir(parents=True, exist_ok=True)
        (root / store / name).write_bytes(content)
    return {store: str(root / store) for store, _ in files}


def write_definitions(location) -> None:
    """Write basket items, matching rules, brand terms, unit factors and a price index.

    The basket has six 2 kg staples and one item that matches no product.
    """
    items = [
        {"item_name": name, "item_code": f"C{i}", "pack_size": "2.0kg"}
        | {"min_price": 100.0, "max_price": 300.0}
        for i, name in enumerate((*_STAPLES, "caviar"))
    ]
    rules = [
        {
            "rule_set": rule_set,
            "item_name": name,
            "quantity": 2.0,
            "units": ["kg", "kilo", "kg"],
        }
        | {"all_words": name.split()[:-1], "any_words": [name.split()[-1], "it's"]}
        | {"no_words": excluded}
        for rule_set, excluded in (
            ("strict", ["icing", "steak"]),
            ("broad", []),
            ("piece", ["box"]),
        )
        for name in _STAPLES
    ]
    terms = [
        {"brand_list": brand_list, "term": term}
        for brand_list, brand_terms in (
            ("short", ["ALVO"]),
            ("long", ["SUN HILL", "ALVO", "NEW ALVO", "O'B"]),
        )
        for term in brand_terms
    ]
    factors = [
        ("kg", "kg", 1.0),
        ("kilo", "kg", 1.0),
        ("g", "kg", 0.001),
        ("l", "l", 1.0),
    ]
    factors += [("ml", "l", 0.001), ("fl. oz", "l", 0.03)]
    releases = [
        {"item_code": code, "month_start": month, "index_value": value}
        for month, values in (
            (date(2025, 12, 1), [80.0, 100.0]),
            (date(2026, 1, 1), [110.0, None]),
        )
        for value in values
        for code in ("C0", "C2", "C3", "C4" if month.month == 1 else "C5")
    ]
    columns = ("unit_text", "base_unit", "factor")
    write_table(location, "unit_factors", [dict(zip(columns, row)) for row in factors])
    write_table(
        location, "official_price_index", _assign_large_ids(releases, "release_id")
    )
    write_table(location, "basket_items", items)
    write_table(location, "basket_rules", _assign_large_ids(rules, "rule_id")[::-1])
    write_table(location, "brand_terms", _assign_large_ids(terms, "term_id")[::-1])


def write_prices(location, prices: list[tuple]) -> str:
    """Write a warehouse of 2 kg packs from (day offset, store, product, price[, category]) tuples."""
    prices = [(*price, "Food")[:5] for price in prices]
    date_ids = _build_id_map(day for day, *_ in prices)
    store_ids = _build_id_map(store for _, store, *_ in prices)
    category_ids = _build_id_map(category for *_, category in prices)
    product_ids = _build_id_map((name, category) for _, _, name, _, category in prices)
    tables = {
        "dim_dates": [
            {"date_id": key, "price_date": sample_date(day)}
            for day, key in date_ids.items()
        ],
        "dim_stores": [
            {"store_id": key, "store_name": name} for name, key in store_ids.items()
        ],
        "dim_categories": [
            {"category_id": key, "category_name": name}
            for name, key in category_ids.items()
        ],
        "dim_products": [
            {
                "product_id": key,
                "product_name": name,
                "category_id": category_ids[category],
            }
            | {"unit": "Kg", "quantity": 2.0}
            for (name, category), key in product_ids.items()
        ],
        "fact_prices": [
            {
                "price_id": price_id,
                "date_id": date_ids[day],
                "store_id": store_ids[store],
            }
            | {"product_id": product_ids[name, category], "price": float(price)}
            for price_id, (day, store, name, price, category) in enumerate(prices, 1)
        ],
    }
    for name, rows in tables.items():
        write_table(location, name, rows)
    write_definitions(location)
    return str(location)


def write_edge_case_tables(location, seed: int = 7) -> str:
    """Write all tables with ties, nulls, orphaned foreign keys, unusual text and a hot product key."""
    rng = random.Random(seed)
    dates = [{"price_date": sample_date(day)} for day in range(40) if day % 9 != 4]
    rng.shuffle(dates)
    stores = [
        {"store_name": name} for name in ("StoreB", "StoreA", "storea", "Ünï 'Mart'")
    ]
    categories = [
        {"category_name": name}
        for name in ("Food", "Food", "food ", None, "", "Unused")
    ]
    dates = _assign_large_ids(dates, "date_id")
    stores = _assign_large_ids(stores, "store_id")
    categories = _assign_large_ids(categories, "category_id")

    names = [f"{brand} {staple.title()}" for brand in _BRANDS for staple in _STAPLES]
    names += [*_EDGE_CASE_NAMES, *_EDGE_CASE_NAMES, *rng.sample(names, 12)]
    products = [
        {
            "product_name": name,
            "category_id": rng.choice(
                [*(row["category_id"] for row in categories[:5]), None, 5]
            ),
            "unit": rng.choice(["Kg"] * 8 + ["kg", " KILO\t", "L", "", None]),
            "quantity": rng.choice(
                [2.0] * 16 + [0.25, 1e7, 12345678.5, 0.0001, 5.0, None]
            ),
        }
        for name in names
    ]
    products[0] |= {
        "category_id": categories[0]["category_id"],
        "unit": "Kg",
        "quantity": 2.0,
    }
    products = _assign_large_ids(products, "product_id")

    facts = []
    for _ in range(4_500):
        product = products[0] if rng.random() < 1 / 3 else rng.choice(products)
        has_constant_price = product["product_id"] % 4 == 0
        price = rng.choice(
            [100.0, 300.0, 0.0, -20.0, 2500.0, *[150.1, 155.0, 160.5, 170.0] * 8]
        )
        facts.append(
            {
                "date_id": rng.choice(dates)["date_id"],
                "store_id": rng.choices(stores, [50, 35, 14, 0.2])[0]["store_id"],
                "product_id": product["product_id"],
                "price": 199.9 if has_constant_price else price,
                "source_file": rng.choice(["old.csv", None]),
            }
        )
    for fact, (key, rows) in zip(
        facts, [("date_id", dates), ("store_id", stores), ("product_id", products)] * 5
    ):
        fact[key] = rows[-1][key] + 1

    def choose_cell_value(values):
        return rng.choice(values if rng.random() < 0.6 else _TEXT_CELLS)

    master_rows = [
        {
            "price_date": sample_date(rng.randrange(30, 50)),
            "store_name": rng.choice(["StoreA", "StoreB", "StoreZ"]),
            "source_file": rng.choice(["old.csv", "new.csv", "new, too.xlsx"]),
        }
        | {
            f"{column}_{dialect}": choose_cell_value(values)
            for dialect in (1, 2)
            for column, values in (
                ("name", [*names[-30:], "Novel Rice", "novel rice", "Novel Tea"]),
                ("category", ["Food", "Drinks", "food "]),
                ("unit", ["Kg", "g"]),
                ("quantity", ["2", " 2.50 ", "6x500", "1,000", "1d", "2e0"]),
                ("price", _PRICE_CELLS),
            )
        }
        for _ in range(600)
    ]
    files = {
        (store, f"{stem}{copy_suffix}.csv"): rng.choice(
            [b"Name\nRice\n", b"Name\nTea\n"]
        )
        for store in ("StoreA", "StoreB")
        for stem in ("2026-01-02", "02-01-2026", "2026-01-03", "2026-02-30", "latest")
        for copy_suffix in (" (1)", " (2)", "")
    }
    tables = {
        "dim_dates": dates,
        "dim_stores": stores,
        "dim_categories": categories,
        "dim_products": products,
        "fact_prices": _assign_large_ids(facts, "price_id"),
        "master_rows": _assign_large_ids(master_rows + master_rows[:20], "row_id"),
        "sheet_files": make_sheet_file_rows(files),
    }
    for name, rows in tables.items():
        write_table(location, name, rng.sample(rows, len(rows)))
    write_definitions(location)
    return str(location)


def write_empty_tables(location) -> str:
    """Write every table with zero rows."""
    for name in schemas.TABLES:
        write_table(location, name, [])
    return str(location)


def sample_date(day_offset: int) -> date:
    """Return the date `day_offset` days after FIRST_DAY, which is a Monday."""
    return FIRST_DAY + timedelta(days=day_offset)


def _build_id_map(values) -> dict:
    return {value: i for i, value in enumerate(dict.fromkeys(values), 1)}


def _assign_large_ids(rows: list[dict], id_column: str) -> list[dict]:
    """Assign non-consecutive IDs above the range in which doubles represent all integers exactly."""
    return [{id_column: LARGE_ID_BASE + 3 * i + 1} | row for i, row in enumerate(rows)]
