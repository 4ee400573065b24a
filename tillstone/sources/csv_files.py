"""Write and read CSV table exports with a header row. For externally produced CSV, see ``csv_tables``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would escape quotes with backslashes, trim values on write and drop NUL characters on read.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so cap the records per exported file.
RECORDS_PER_FILE = 1_000_000

# Manifest file in a versioned export directory that lists the subdirectories of the current version.
CURRENT = "CURRENT"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files. Nulls become empty fields."""
    # Quote single-column output: an unquoted empty value would be a blank line, which readers skip.
    options = {**_CSV_OPTIONS, "lineSep": "\n", "quoteAll": len(df.columns) == 1}
    df.write.options(**options, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output unchanged, as strings if no schema is given. Empty fields become null.

    Fails on a header mismatch and, if all columns are read, on a record with the wrong field count.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(paths, schema=schema)
