"""Import CSV files and folders. Each call creates a new delivery with the source `files`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.imports.channels import ALL_TABLES, FILES, VALID_LINES, Channel
from peerlake.imports.deliveries import (
    IMPORT_FAULTS,
    IMPORT_LOG,
    LoadRule,
    import_deliveries,
    import_table_files,
    load_as_delivered,
)
from peerlake.imports.faults import format_fault_message
from peerlake.imports.quarantine import LINE_LOG, import_with_quarantine
from peerlake.sources.csv_lines import read_delivery, read_lines
from peerlake.sources.scratch import temporary_tables
from peerlake.sources.store import Snapshot, Store


def import_folder(
    store: Store, folder: str, sep: str = ",", load: LoadRule = load_as_delivered
) -> DataFrame:
    """Atomically import a folder containing the ten `<table>.csv` files.

    Returns the delivery's log rows. On rejection, `first_fault` gives the file, line and reason.
    """
    delivery_id = _next_delivery_id(store.snapshot())
    with temporary_tables(store.spark):
        lines = read_delivery(store.spark, folder, sep, delivery_id)
        return _build_import_report(
            import_deliveries(store, lines, load, FILES), ALL_TABLES, delivery_id
        )


def import_file(
    store: Store,
    table: str,
    path: str,
    sep: str = ",",
    load: LoadRule = load_as_delivered,
) -> DataFrame:
    """Atomically import one CSV file into a table. Returns the same report as `import_folder`."""
    delivery_id = _next_delivery_id(store.snapshot())
    with temporary_tables(store.spark):
        lines = read_lines(store.spark, {table: str(path)}, sep, delivery_id)
        return _build_import_report(
            import_table_files(store, lines, table, load, FILES), table, delivery_id
        )


def salvage_folder(store: Store, folder: str, sep: str = ",") -> DataFrame:
    """Import a folder's valid lines and quarantine the rest. Returns each line's outcome."""
    delivery_id = _next_delivery_id(store.snapshot())
    with temporary_tables(store.spark):
        lines = read_delivery(store.spark, folder, sep, delivery_id)
        snapshot = import_with_quarantine(store, lines, FILES)
    return _get_delivery_log_rows(snapshot, LINE_LOG, VALID_LINES, delivery_id)


def _next_delivery_id(snapshot: Snapshot) -> int:
    logs = [
        snapshot.table(name)
        for name in (IMPORT_LOG, LINE_LOG)
        if name in snapshot.tables
    ]
    max_id_dfs = [
        log.where(F.col("source") == FILES).agg(F.max("delivery_id")) for log in logs
    ]
    return 1 + max((df.first()[0] or 0 for df in max_id_dfs), default=0)


def _get_delivery_log_rows(
    snapshot: Snapshot, log_table: str, scope: str, delivery_id: int
) -> DataFrame:
    return (
        Channel(FILES, scope)
        .own(snapshot.table(log_table))
        .where(F.col("delivery_id") == delivery_id)
    )


def _build_import_report(snapshot: Snapshot, scope: str, delivery_id: int) -> DataFrame:
    first_fault = _get_delivery_log_rows(
        snapshot, IMPORT_FAULTS, scope, delivery_id
    ).where("is_first")
    message = first_fault.agg(F.min(format_fault_message())).scalar()
    return _get_delivery_log_rows(snapshot, IMPORT_LOG, scope, delivery_id).withColumn(
        "first_fault", message
    )
