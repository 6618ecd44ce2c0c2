"""Reference tables over JDBC.

The transaction-code table usually lives in a relational database. Reads go
through Spark's JDBC source: column pruning and simple filters (such as the
source-system filter) are pushed into the database's query, so only the rows
and columns needed cross the connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types for storing the code table: codes stay text, blanks and case kept.
CODE_TABLE_COLUMN_TYPES = "fin_trans_cd VARCHAR(64), src_sys VARCHAR(64), fin_trans_desc VARCHAR(256)"


def jdbc_lookup_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                     src_sys: str | None = None) -> DataFrame:
    """Read ``table`` (a table name or an aliased subquery such as
    ``(SELECT ... ) v``) over JDBC; with ``src_sys`` only that system's rows,
    the filter running inside the database."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    if src_sys is not None:
        df = df.where(F.col("src_sys") == F.lit(src_sys))
    return df


def load_lookup_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                      mode: str = "overwrite") -> None:
    """Store a code table in a database with text columns for the codes."""
    (
        df.write.mode(mode)
        .option("createTableColumnTypes", CODE_TABLE_COLUMN_TYPES)
        .jdbc(url, table, properties=properties or {})
    )
