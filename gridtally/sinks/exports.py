"""Exports for users and tools that do not read the stored tables directly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.errors import DataError
from gridtally.sinks.store import Store

# Escape quotes by doubling them and preserve whitespace so that any string round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# File name limit in bytes. Spark percent-encodes each character matching the pattern below as three bytes.
_MAX_FILENAME_LENGTH = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def write_csv(df: DataFrame, store: Store, table: str) -> DataFrame:
    """Overwrite a directory of CSV files, each with a header, and read it back with the same schema.

    Nulls are written as empty cells, and doubles are written at full precision.
    """
    df.write.mode("overwrite").options(**_CSV_DIALECT).csv(store.path(table))
    # Without a nullValue sentinel, the reader would also parse quoted empty strings as null.
    reader = store.spark.read.schema(df.schema).options(
        **_CSV_DIALECT, multiLine=True, nullValue="\0"
    )
    return reader.csv(store.path(table), enforceSchema=False)


def write_partitioned(
    df: DataFrame, store: Store, table: str, column: str
) -> DataFrame:
    """Overwrite a table with one ``folder=<value>`` partition per value of a string column, and read it back.

    Raises ``DataError`` before modifying the existing export if a value is not a valid directory name.
    """
    name_bytes = (
        len("folder=")
        + F.octet_length(column)
        + 2 * F.regexp_count(column, F.lit(_ESCAPED_CHARS_PATTERN))
    )
    if (
        invalid_row := df.select(column)
        .filter((name_bytes > _MAX_FILENAME_LENGTH) | F.col(column).contains("\0"))
        .head()
    ):
        raise DataError(
            f"no folder can be named {invalid_row[0]!r}: it is too long or holds a null character"
        )
    return store.write(table, df.withColumn("folder", F.col(column)), "folder").drop(
        "folder"
    )
