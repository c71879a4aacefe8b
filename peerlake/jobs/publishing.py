"""Publish the standard reports as tables."""

from threading import Lock

from pyspark.sql import DataFrame

from peerlake.parallel import in_parallel
from peerlake.reports.standard import ReportParameters, standard_reports
from peerlake.sources.scratch import temporary_tables
from peerlake.sources.store import Replace, Snapshot, Store
from peerlake.sources.tables import literal_table


def publish_reports(
    source: Snapshot, target: Store, parameters: ReportParameters
) -> DataFrame:
    """Run every standard report against one snapshot and return (report, row_count).

    Each report overwrites its table in `target` as soon as it completes, with a marker recording
    the state of the ten source tables and the parameters used. Reruns compute only missing or
    stale reports. `target` may be the source's own store.
    """
    spark = target.spark
    reports = standard_reports(parameters)
    fingerprint = f"{source.school_state} with {parameters}"
    initial_snapshot = target.snapshot()
    commit_lock = Lock()

    def publish_report(name: str) -> None:
        with temporary_tables(spark):
            staged = initial_snapshot.stage(name, Replace(reports[name](source.school)))
        with commit_lock:
            target.snapshot().publish(
                {name: staged}, {_publish_marker_key(name): fingerprint}
            )

    pending_reports = [
        name
        for name in reports
        if initial_snapshot.marks.get(_publish_marker_key(name)) != fingerprint
    ]
    in_parallel(spark, publish_report, pending_reports)

    tables = target.snapshot().tables
    row_counts = [
        {"report": name, "row_count": sum(part.rows for part in tables[name].parts)}
        for name in reports
    ]
    return literal_table(spark, row_counts, "report string, row_count bigint")


def _publish_marker_key(report: str) -> str:
    return f"published/{report}"
