"""Reconcile the points ledger with the reviews that were actually started."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.rules import first_matching_rule
from peerlake.operators.places import with_global_row_number
from peerlake.operators.timeline import fits_one_task
from peerlake.reports.points import get_review_payments
from peerlake.school import School
from peerlake.sources.scratch import materialize_with
from peerlake.sources.store import Append, Replace, Store
from peerlake.writes.ledger import PAIR_KEY

LEDGER_REPAIRS = "ledger_repairs"
UNCHANGED = "unchanged"


def repair_ledger(store: Store) -> DataFrame:
    """Reconcile to one row per pair and one point per started review, and return the repair plan.

    The new ledger is committed atomically with its changes, which are logged in `ledger_repairs`
    with the store `version` that made them. A consistent ledger is not rewritten.
    """
    snapshot = store.snapshot()
    max_id = snapshot.highest_ids(["transferred_points"])["transferred_points"] or 0
    is_changed = F.col("action") != UNCHANGED
    repairs, change_count = materialize_with(
        plan_repairs(snapshot.school, max_id), F.count_if(is_changed)
    )
    repair_log = repairs.where(is_changed).withColumn(
        "version", F.lit(snapshot.version + 1)
    )
    changes = {LEDGER_REPAIRS: Append(repair_log)}
    if change_count:
        ledger = repairs.selectExpr("id", *PAIR_KEY, "new_amount AS points_amount")
        changes["transferred_points"] = Replace(
            ledger.where("points_amount IS NOT NULL")
        )
    snapshot.commit(changes)
    return repairs


def plan_repairs(school: School, max_id: int) -> DataFrame:
    """Return every existing or new ledger row with its `old_amount`, `new_amount` and `action`.

    A pair with points due keeps the row with the lowest id, and all other rows are deleted. Missing
    pairs are assigned ids above `max_id`, ordered by their first review.
    """
    ledger = school.transferred_points.selectExpr(
        "id", *PAIR_KEY, "bigint(points_amount) AS old_amount"
    )
    review_starts = get_review_payments(school).selectExpr(*PAIR_KEY, "id AS start_id")
    is_missing = F.expr("id IS NULL AND new_amount IS NOT NULL")
    pair_totals, missing_count = materialize_with(
        review_starts.unionByName(
            ledger.withColumn("is_row", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(PAIR_KEY)
        .agg(
            F.nullifzero(F.count("start_id")).alias("new_amount"),
            F.min("start_id").alias("first_start"),
            F.min("id").alias("id"),
            F.max("old_amount").alias("old_amount"),
            F.count("is_row").alias("ledger_rows"),
        ),
        F.count_if(is_missing),
    )
    # The aggregates fully describe single-row pairs, so only duplicates are joined to the ledger.
    unique_df = pair_totals.where("ledger_rows = 1").selectExpr(
        *ledger.columns, "IF(id IS NOT NULL, new_amount, NULL) AS new_amount"
    )
    is_same_pair = F.expr(
        " AND ".join(f"ledger.{name} <=> kept.{name}" for name in PAIR_KEY)
    )
    duplicates_df = (
        ledger.alias("ledger")
        .join(pair_totals.where("ledger_rows > 1").alias("kept"), is_same_pair)
        .selectExpr("ledger.*", "IF(ledger.id = kept.id, new_amount, NULL)")
    )
    should_split = not fits_one_task(school.spark, missing_count)
    inserts_df = with_global_row_number(
        pair_totals.where(is_missing), "first_start", "place", should_split
    ).select(F.col("place") + max_id, *PAIR_KEY, F.lit(None), "new_amount")
    action_rules = {
        "deleted": F.isnull("new_amount"),
        "inserted": F.col("id") > max_id,
        "updated": ~F.col("old_amount").eqNullSafe(F.col("new_amount")),
    }
    repairs = unique_df.union(duplicates_df).union(inserts_df)
    return repairs.withColumn("action", first_matching_rule(action_rules, UNCHANGED))
