"""Register stored tables in the Spark catalog so they can be queried with SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careledger.sources import files
from careledger.sources.store import StoredTable

DEFAULT_DATABASE = "clinic_reporting"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped_path = (
        files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def create_database(spark: SparkSession, database: str, root: str) -> None:
    """Create the database at ``<root>/<database>.db`` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {_location_clause(spark, f'{root}/{database}.db')}"
    )


def create_table(
    spark: SparkSession,
    database: str,
    table_name: str,
    schema: StructType,
    path: str,
    varchar_lengths: Mapping[str, int] | None = None,
) -> None:
    """Create a Parquet table at ``path`` if it does not exist. Columns in ``varchar_lengths`` become ``VARCHAR``."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    column_types.update(
        {
            column: f"varchar({length})"
            for column, length in (varchar_lengths or {}).items()
            if column in column_types
        }
    )
    columns_ddl = ", ".join(
        f"{_quote_identifier(column)} {data_type}"
        for column, data_type in column_types.items()
    )
    qualified_name = _quote_identifier(database, table_name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet {_location_clause(spark, path)}"
    )


def read_catalog_table(
    spark: SparkSession, database: str, table_name: str
) -> DataFrame:
    """Read a table from the given catalog database."""
    return spark.table(_quote_identifier(database, table_name))


def publish_table(
    df: DataFrame, database: str, table_name: str, root: str
) -> DataFrame:
    """Create or replace a catalog table and return it.

    The data is written before the table location is switched, so SQL users see either the old or the new version.
    """
    spark = df.sparkSession
    stored_table = StoredTable(spark, f"{root}/{table_name}")
    stored_table.replace(df)
    qualified_name = _quote_identifier(database, table_name)
    location = stored_table.location()
    if not spark.catalog.tableExists(qualified_name):
        create_table(spark, database, table_name, df.schema, location)
    elif spark.table(qualified_name).dtypes == df.dtypes:
        spark.sql(
            f"ALTER TABLE {qualified_name} SET {_location_clause(spark, location)}"
        )
    else:
        raise ValueError(
            f"{database}.{table_name} exists with other columns than {df.columns}"
        )
    return spark.table(qualified_name)
