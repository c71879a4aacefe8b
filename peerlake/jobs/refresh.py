"""Refresh a store end to end: import deliveries, apply requests and rebuild the report."""

from pyspark.sql import DataFrame

from peerlake.imports.deliveries import import_deliveries
from peerlake.reports.overview import peer_totals
from peerlake.sources.store import Replace, Store
from peerlake.writes.requests import apply_requests

PEER_TOTALS = "peer_totals"


def load_apply_report(store: Store, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Import the deliveries, apply the requests, then write and return `peer_totals`.

    Each step is a single commit and skips work already recorded in its log, so the job can be
    safely rerun after a failure at any step.
    """
    import_deliveries(store, lines)
    snapshot = apply_requests(store, requests)
    return snapshot.commit({PEER_TOTALS: Replace(peer_totals(snapshot.school))}).table(
        PEER_TOTALS
    )
