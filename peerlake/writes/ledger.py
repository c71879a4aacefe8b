"""Upsert review point payments into the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.rules import first_matching_rule
from peerlake.operators.joins import lookup
from peerlake.operators.places import with_global_row_number
from peerlake.operators.sizing import materialize_coalesced
from peerlake.sources.scratch import materialize
from peerlake.sources.store import Upsert

PAIR_KEY = ["checking_peer", "checked_peer"]


def build_ledger_upsert(
    ledger: DataFrame, starts: DataFrame, max_id: int, split: bool = True
) -> Upsert:
    """Build the ledger upsert that adds one point for each row of `starts` (pair, seq).

    Every existing row of a directed pair is incremented by the pair's points. Each new pair gets
    one row, with ids assigned above `max_id` in order of first payment. Amounts are widened to
    bigint to avoid integer overflow.
    """
    payments = starts.groupBy(PAIR_KEY).agg(
        F.count("*").alias("points"), F.min("seq").alias("seq")
    )
    if split:
        payments = materialize(payments)
    matched = materialize_coalesced(lookup(ledger, payments, PAIR_KEY, "inner"))
    updated = matched.selectExpr(
        "id", *PAIR_KEY, "points_amount + points AS points_amount"
    )
    unmatched = payments.join(
        matched.select(PAIR_KEY).distinct(), PAIR_KEY, "left_anti"
    )
    inserted = with_global_row_number(unmatched, "seq", "position", split).select(
        F.col("position") + max_id, *PAIR_KEY, "points"
    )
    return Upsert(updated.union(inserted), ["id"])


def label_merge_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each ledger row in `after` as inserted, updated or unchanged relative to `before`."""
    rules = {
        "inserted": F.isnull("old_amount"),
        "updated": F.expr("old_amount != points_amount"),
    }
    return after.join(
        before.selectExpr("id", "points_amount AS old_amount"), "id", "left"
    ).select(
        "id",
        *PAIR_KEY,
        F.col("points_amount").cast("bigint"),
        first_matching_rule(rules, "unchanged").alias("merge_result"),
    )
