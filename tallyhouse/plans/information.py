"""Metadata about the tables stored in a warehouse."""

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import literal_frame
from tallyhouse.plans import catalog
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import Folder
from tallyhouse.sources.table import Table

INFORMATION_SCHEMA = (
    "table_name string, layer string, row_count bigint, column_types string, size_bytes bigint, "
    "created_at timestamp, modified_at timestamp, changed_since_creation boolean"
)


def get_stored_tables(warehouse: Warehouse, *names: str) -> dict[str, Table]:
    """Return the tables that exist in the warehouse or its raw folder, optionally filtered to `names`."""
    spark = warehouse.spark
    folders = (Folder(spark, path) for path in (warehouse.raw_dir, warehouse.root))
    candidates = (
        Table(spark, f"{folder.path}/{name}")
        for folder in folders
        for name in names or folder.names()
    )
    return {table.name: table for table in candidates if table.exists()}


def describe_tables(warehouse: Warehouse, *names: str) -> DataFrame:
    """Return one metadata row for each table from `get_stored_tables`.

    Only current rows are counted, not replaced ones. Nothing is written. An unknown name raises `MissingTableError`.
    """
    spark = warehouse.spark
    stored_tables = get_stored_tables(warehouse, *names)

    def describe_table(name: str) -> tuple:
        table = stored_tables.get(name) or warehouse.table(name)
        df, (created_at, modified_at) = table.read(), table.write_times()
        column_types = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        return (
            name,
            _get_layer(name),
            df.count(),
            column_types,
            table.size_bytes(),
            created_at,
            modified_at,
            created_at != modified_at,
        )

    return literal_frame(
        spark,
        run_concurrently(spark, describe_table, names or stored_tables),
        INFORMATION_SCHEMA,
    )


def _get_layer(name: str) -> str:
    if name.endswith("_raw"):
        return "raw"
    return "mart" if name in catalog.MARTS | catalog.ON_DEMAND_MARTS else "warehouse"
