"""Round-trip CSV exports and readers for external CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, as in RFC 4180. By default Spark would trim fields, treat
# backslashes as escapes and rewrite line breaks inside quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_EXTERNAL_CSV_OPTIONS = {"escape": '"', "multiLine": "true"}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` to a new folder as one CSV file per task, each with a header."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    skip_header_check: bool = False,
) -> DataFrame:
    """Read files written by `write_csv`.

    Empty strings are read as null. A header that does not match `schema` is an error unless
    `skip_header_check` is set.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=skip_header_check
    )
    return reader.csv(paths)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header of a CSV file, or the header shared by the files in a folder."""
    header_row = spark.read.options(**_EXTERNAL_CSV_OPTIONS).csv(path).first()
    return [(header or "").removeprefix("\ufeff") for header in header_row or ()]


def read_columns_by_header(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read CSV columns as strings, using `columns` to map headers to output column names.

    Headers are matched exactly and in any order; Spark's own matching is case-insensitive and
    cannot distinguish Price from price. Raises ValueError if a header is missing.
    """
    headers = read_header(spark, path)
    if missing := [header for header in columns if header not in headers]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    schema = ", ".join(f"cell_{position} STRING" for position in range(len(headers)))
    raw_df = (
        spark.read.schema(schema)
        .options(**_EXTERNAL_CSV_OPTIONS, header=True)
        .csv(path)
    )
    return raw_df.selectExpr(
        *(f"cell_{headers.index(header)} AS {name}" for header, name in columns.items())
    )
