"""Read and write basket definitions as CSV files that analysts edit by hand.

A folder contains basket_items.csv, basket_rules.csv and brand_terms.csv, with the tables' column
names as headers. Arrays are serialised as pipe-delimited values or as JSON.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from shelfgauge.functions.sql import exprs
from shelfgauge.functions.text import parse_number
from shelfgauge.schemas import DEFINITION_TABLES
from shelfgauge.sources.csv_files import read_columns_by_header, write_csv
from shelfgauge.sources.scratch import materialize
from shelfgauge.sources.storage import Folder


def write_definitions(df: DataFrame, folder: str, table_name: str) -> None:
    """Export a definition table to CSV so that it round-trips through `read_definitions`."""

    def to_csv_expr(field: StructField) -> str:
        if not isinstance(field.dataType, ArrayType):
            return field.name
        delimited = f"array_join({field.name}, '|')"
        return f"IF({_parse_list_expr(delimited)} = {field.name}, {delimited}, to_json({field.name}))"

    serialised_df = df.selectExpr(
        *(f"{to_csv_expr(field)} AS {field.name}" for field in df.schema)
    )
    write_csv(serialised_df.orderBy(df.columns[0]), f"{folder}/{table_name}.csv")


def read_definitions(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read, materialize and validate a definition table from its CSV file.

    Raises ValueError with the file path for a missing column, a malformed number or array, or a
    duplicate key.
    """
    path = f"{folder}/{table_name}.csv"
    schema = StructType.fromDDL(DEFINITION_TABLES[table_name])
    if not Folder(spark, folder).exists(f"{table_name}.csv"):
        raise FileNotFoundError(f"{path} does not exist")
    raw_df = read_columns_by_header(
        spark, path, dict(zip(schema.names, schema.names))
    ).fillna("")
    parse_exprs = (
        f"{_serialise_field_expr(field)} AS {field.name}" for field in schema
    )
    parsed_df = materialize(
        raw_df.selectExpr(*parse_exprs, "struct(*) AS cells"), table_name
    )

    key = schema.names[0]
    parse_error_exprs = (
        f"IF({c} IS NULL, concat('a bad {c}: ', quote(cells.{c})), NULL)"
        for c in schema.names
    )
    duplicate_key_expr = (
        f"IF(count(*) > 1, concat('a repeated {key}: ', quote(string({key}))), NULL)"
    )
    error_exprs = exprs(
        f"coalesce(min(coalesce({', '.join(parse_error_exprs)})), {duplicate_key_expr}) AS fault"
    )
    (error,) = parsed_df.groupBy(key).agg(*error_exprs).selectExpr("min(fault)").first()
    if error:
        raise ValueError(f"{path} has {error}")
    return parsed_df.drop("cells")


def _serialise_field_expr(field: StructField) -> str:
    match field.dataType:
        case ArrayType():
            return _parse_list_expr(field.name)
        case DoubleType():
            return parse_number(field.name)
        case LongType():
            return f"try_cast({field.name} AS BIGINT)"
    return field.name


def _parse_list_expr(column: str) -> str:
    return f"""CASE WHEN {column} = '' THEN array()
        WHEN startswith({column}, '[') THEN from_json({column}, 'ARRAY<STRING>')
        ELSE split({column}, '[|]') END"""
