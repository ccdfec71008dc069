"""Test loading basket definitions from CSV files. The errors in the files are synthetic."""

import shutil
from pathlib import Path

import pytest

from shelfgauge import cli
from shelfgauge.plans import baskets
from shelfgauge.plans.upkeep import basket_definition_load
from shelfgauge.schemas import DEFINITION_TABLES
from shelfgauge.sources.snapshots import Snapshot
from tests.helpers import assert_same_rows, read_table, to_sorted_tuples, write_table
from tests.samples import write_store_folders, write_prices

EXAMPLE_DIR = Path(__file__).parents[1] / "examples" / "basket"


@pytest.fixture
def location(tmp_path):
    prices = [
        (0, "StoreA", "Old Mill Golden Field Rice", 150),
        (0, "StoreA", "Sugar Rice", 170),
    ]
    return write_prices(tmp_path / "tables", prices)


def copy_example_with_edit(target_dir: Path, file_name: str, old: str, new: str) -> str:
    shutil.copytree(EXAMPLE_DIR, target_dir)
    (target_dir / file_name).write_text(
        (EXAMPLE_DIR / file_name).read_text().replace(old, new, 1)
    )
    return str(target_dir)


def test_end_to_end_from_initial_load_to_store_verdict(spark, tmp_path, output):
    header = b"Name,Unit,Quantity,Price\n"
    sheets = {
        ("StoreA", "2026-04-01.csv"): header + b"Blue Coast Rice,kg,2,300\n",
        ("StoreB", "2026-04-01.csv"): header + b"Blue Coast Rice,kg,2,280\n",
    }
    folder_args = [
        "=".join(pair) for pair in write_store_folders(tmp_path, sheets).items()
    ]
    warehouse = str(tmp_path / "prices")
    cli.main(
        [
            "basket_definition_load",
            warehouse,
            "--output",
            warehouse,
            "--folder",
            str(EXAMPLE_DIR),
        ]
    )
    cli.main(
        [
            "sheets_to_warehouse",
            warehouse,
            "--output",
            warehouse,
            "--folders",
            *folder_args,
        ]
    )
    cli.main(["store_verdict", warehouse, "--output", output])
    (verdict,) = Snapshot.latest(spark, output).read("verdict").collect()
    assert (verdict.basket_winner, verdict.brand_winner) == ("StoreB", "StoreB")
    assert Snapshot.latest(spark, warehouse).unused_folders() == []


def test_special_characters_and_arrays_round_trip_through_csv(spark, location, output):
    rules = read_table(location, "basket_rules")
    for rule, words in zip(
        rules, (["a|b"], [""], ["[x", ' "q",\r\n'], [" é ", "", "\\"])
    ):
        rule["no_words"] = words
    write_table(location, "basket_rules", rules)
    basket_definition_load(spark, location, output=output)
    for name in DEFINITION_TABLES:
        assert_same_rows(
            Snapshot.latest(spark, output).read(name), read_table(location, name)
        )
    assert baskets.daily_basket_cost(spark, output).first().basket_cost == 150 + 170


def test_invalid_definition_is_reported_and_nothing_is_published(
    spark, location, tmp_path
):
    folder = copy_example_with_edit(
        tmp_path / "csv", "basket_items.csv", "15,150", "150,15"
    )
    report_df = basket_definition_load(spark, location, folder=folder, output=location)
    assert {
        ("item", "Rice 2kg", 2, 2, "ok"),
        ("item", "Sugar 2kg", 1, 0, "shadowed"),
        ("item", "Salt 1kg", 0, 0, "invalid"),
        ("rule", "13", 0, 0, "unused"),
        ("term", "3", 1, 1, "ok"),
        ("term", "5", 1, 0, "shadowed"),
    } <= set(to_sorted_tuples(report_df, *report_df.columns))
    assert Snapshot.latest(spark, location).version == 0


@pytest.mark.parametrize(
    ("file", "old", "new", "message"),
    [
        ("basket_items.csv", "max_price", "Max_Price", "no column max_price"),
        ("basket_rules.csv", ",700,", ",7OO,", "a bad quantity: '7OO'"),
        ("brand_terms.csv", "2,short", " 1,short", "a repeated term_id: '1'"),
    ],
)
def test_invalid_file_raises_with_file_name_and_nothing_is_published(
    spark, location, tmp_path, file, old, new, message
):
    folder = copy_example_with_edit(tmp_path / "csv", file, old, new)
    with pytest.raises(ValueError, match=f"{file} has {message}"):
        basket_definition_load(spark, location, folder=folder, output=location)
    assert Snapshot.latest(spark, location).version == 0
