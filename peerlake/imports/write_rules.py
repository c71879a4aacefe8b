"""Import into a live store, applying the same write rules to delivered rows as to requests.

    import_deliveries(store, lines, load=load_with_write_rules)
    import_file(store, "xp", path, load=load_with_write_rules)

Deliveries are accepted or rejected as usual. In accepted deliveries, every review Start also
transfers a point to the reviewer, and every XP row must pass award validation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.states import is_start
from peerlake.imports.channels import Channel
from peerlake.imports.deliveries import IMPORT_LOG
from peerlake.operators.timeline import in_hot_group
from peerlake.parallel import in_parallel
from peerlake.reports.outcomes import get_keyed_checks
from peerlake.schema import TABLES
from peerlake.school import School
from peerlake.sources.scratch import materialize
from peerlake.sources.store import Append, Change, Snapshot, Upsert
from peerlake.sources.tables import empty_table
from peerlake.writes.awards import validate_awards
from peerlake.writes.batch import is_accepted
from peerlake.writes.history import History, lookup_checks, union_stage_events
from peerlake.writes.ledger import build_ledger_upsert

REJECTED_AWARDS = "refused_awards"
POINTS_PAID = "points_paid_on_import"

_DELIVERY_KEY = ["delivery_id", *Channel._fields]


class AwardRejectedError(ValueError):
    """Raised when an XP row fails validation during a strict import. The store is unchanged."""


def load_with_write_rules(
    snapshot: Snapshot, incoming: dict[str, DataFrame]
) -> dict[str, Change]:
    """Build the changes that load the incoming tables, transfer points and quarantine invalid XP.

    Points are added on top of the incoming ledger rows, so senders should omit ledger rows for the
    reviews they deliver. Rejected XP rows go to `refused_awards`. No foreign key references an
    award, so the rest of the delivery still loads.
    """
    stored_school = snapshot.school
    changes: dict[str, Change] = {name: Append(df) for name, df in incoming.items()}
    incoming = {
        name: (
            incoming[name]
            if name in incoming
            else _create_empty_rows(stored_school.spark, name)
        )
        for name in TABLES
    }
    combined_school = stored_school.with_tables(
        **{
            name: stored_school.table(name).union(
                incoming[name].select(TABLES[name].columns)
            )
            for name in ("tasks", "checks", "transferred_points")
        }
    )
    rules = {
        "xp": lambda: _build_award_changes(snapshot, combined_school, incoming),
        "p2p": lambda: _build_point_transfer_changes(
            snapshot, combined_school, incoming
        ),
    }
    for rule_changes in in_parallel(
        stored_school.spark, lambda name: rules[name](), rules.keys() & changes
    ):
        changes |= rule_changes
    return changes


def load_strictly(
    snapshot: Snapshot, incoming: dict[str, DataFrame]
) -> dict[str, Change]:
    """Like `load_with_write_rules`, but raise `AwardRejectedError` for the first invalid XP row."""
    changes = load_with_write_rules(snapshot, incoming)
    if "xp" in changes and (
        rejected := changes[REJECTED_AWARDS].rows.orderBy(_arrival_order()).first()
    ):
        raise AwardRejectedError(
            f"xp {rejected.id} of delivery {rejected.delivery_id}: {rejected.reason}"
        )
    return changes


def summarize_write_rules(
    snapshot: Snapshot, channel: Channel = Channel()
) -> DataFrame:
    """Return the status, rows added, points paid and XP rows rejected for each full delivery."""
    rejected_counts = (
        channel.own(snapshot.table(REJECTED_AWARDS)).groupBy("delivery_id").count()
    )
    return (
        channel.own(snapshot.table(IMPORT_LOG))
        .groupBy("delivery_id", "status")
        .agg(F.sum("rows_added").alias("lines_loaded"))
        .join(channel.own(snapshot.table(POINTS_PAID)), "delivery_id", "left")
        .join(rejected_counts, "delivery_id", "left")
        .selectExpr(
            "delivery_id",
            "status",
            "lines_loaded - zeroifnull(count) AS rows_added",
            "zeroifnull(points_paid) AS points_paid",
            "zeroifnull(count) AS xp_refused",
        )
    )


def _create_empty_rows(spark: SparkSession, table: str) -> DataFrame:
    empty_df = empty_table(
        spark, f"{TABLES[table].ddl}, delivery_id bigint, line_id bigint"
    )
    return Channel().stamp(empty_df)


def _arrival_order(is_award: bool = False) -> Column:
    """Return a sort key that orders by delivery, then events before awards, then line."""
    return F.struct("delivery_id", F.lit(is_award).alias("is_award"), "line_id")


def _build_award_changes(
    snapshot: Snapshot, school: School, incoming: dict[str, DataFrame]
) -> dict[str, Change]:
    awards = incoming["xp"].withColumn("seq", _arrival_order(is_award=True))
    null_string = F.lit(None).cast("string")
    events = union_stage_events(incoming["p2p"], incoming["verter"]).withColumns(
        {"seq": _arrival_order(), "peer": null_string, "task": null_string}
    )
    check_ids = awards.select("check_id")
    stored_checks = lookup_checks(snapshot, check_ids.toDF("id"))
    checks = stored_checks.unionByName(incoming["checks"], allowMissingColumns=True)
    validated_df = materialize(
        validate_awards(
            awards,
            History.of(snapshot, checks),
            school.tasks,
            events,
            split=in_hot_group(
                check_ids.union(events.select("check_id")), ["check_id"]
            ),
        )
    )
    columns = incoming["xp"].columns
    rejected_df = validated_df.where(~is_accepted()).selectExpr(
        *columns, "outcome AS reason"
    )
    return {
        "xp": Append(validated_df.where(is_accepted()).select(columns)),
        REJECTED_AWARDS: Append(rejected_df),
    }


def _build_point_transfer_changes(
    snapshot: Snapshot, school: School, incoming: dict[str, DataFrame]
) -> dict[str, Change]:
    review_starts = materialize(
        incoming["p2p"]
        .where(is_start())
        .join(
            get_keyed_checks(school).withColumnRenamed("peer", "checked_peer"),
            "check_id",
        )
        .select(
            *_DELIVERY_KEY,
            "checking_peer",
            "checked_peer",
            _arrival_order().alias("seq"),
        )
    )
    incoming_ledger = incoming["transferred_points"]
    max_stored_id = F.lit(
        snapshot.highest_ids(["transferred_points"])["transferred_points"]
    )
    max_id = incoming_ledger.agg(
        F.zeroifnull(F.greatest(F.max("id"), max_stored_id))
    ).first()[0]
    ledger_updates = materialize(
        build_ledger_upsert(school.transferred_points, review_starts, max_id).rows
    )
    unmatched_df = incoming_ledger.join(ledger_updates, "id", "left_anti")
    return {
        "transferred_points": Upsert(
            ledger_updates.unionByName(unmatched_df, allowMissingColumns=True), ["id"]
        ),
        POINTS_PAID: Append(
            review_starts.groupBy(_DELIVERY_KEY).agg(F.count("*").alias("points_paid"))
        ),
    }
