"""Validate requests that open and close peer reviews.

A reviewer has at most one open review per peer and task. After any valid Start, accepted or not,
that review is open, and after any valid verdict it is closed. A request's outcome can therefore be
derived from the previous valid request, without replaying the batch sequentially.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.rules import first_matching_rule
from peerlake.functions.states import is_start
from peerlake.operators.joins import flag_members, lookup
from peerlake.operators.timeline import latest
from peerlake.reports.roster import get_nicknames
from peerlake.school import School
from peerlake.writes.batch import (
    ACCEPTED,
    INVALID,
    REVIEW,
    RequestBatch,
    is_accepted,
    is_valid_event,
)
from peerlake.writes.history import History

_REVIEW_KEY = ["checking_peer", "peer", "task"]


def validate_reviews(
    batch: RequestBatch, school: School, history: History, max_ids: Mapping[str, int]
) -> DataFrame:
    """Validate the batch's review requests and return them with an `outcome` column.

    Accepted requests also get the `row_id` of their p2p row, and the `applied_check_id` and
    `check_date` of their check. A Start creates a check, and a verdict applies to the latest one.
    """
    stored_state = history.reviews.groupBy(_REVIEW_KEY).agg(
        F.max_by(is_start(), "id").alias("stored_open"),
        F.struct(
            F.max("check_id").alias("check_id"),
            F.max_by("check_date", "check_id").alias("check_date"),
        ).alias("stored_check"),
    )
    requests = lookup(
        _flag_valid_requests(batch.of_kind(REVIEW), school), stored_state, _REVIEW_KEY
    )
    requests = batch.look_back(
        requests, _REVIEW_KEY, left_open=latest(F.when(F.col("is_valid"), is_start()))
    )
    is_open = F.coalesce("left_open", "stored_open", F.lit(False))
    rejection_rules = {
        INVALID: ~F.col("is_valid"),
        "review_already_open": is_start() & is_open,
        "no_open_review": ~is_start() & ~is_open,
    }
    opens_check = is_accepted() & is_start()
    requests_with_ids = batch.number(
        requests.withColumn("outcome", first_matching_rule(rejection_rules, ACCEPTED)),
        row_id=(is_accepted(), max_ids["p2p"]),
        new_check_id=(opens_check, max_ids["checks"]),
    )
    new_check = F.expr("struct(new_check_id AS check_id, request_date AS check_date)")
    requests_with_checks = batch.look_back(
        requests_with_ids,
        _REVIEW_KEY,
        opened_check=latest(F.when(opens_check, new_check)),
    )
    check = F.when(opens_check, new_check).when(
        is_accepted(), F.coalesce("opened_check", "stored_check")
    )
    return requests_with_checks.select(
        *batch.rows.columns,
        "outcome",
        "row_id",
        check["check_id"].alias("applied_check_id"),
        check["check_date"].alias("check_date"),
    )


def _flag_valid_requests(requests: DataFrame, school: School) -> DataFrame:
    reference_tables = {
        "known_peer": get_nicknames(school, "peer"),
        "known_reviewer": get_nicknames(school, "checking_peer"),
        "known_task": school.tasks.selectExpr("title AS task"),
    }
    for flag_col, reference_df in reference_tables.items():
        requests = flag_members(requests, reference_df, flag_col)
    is_valid = F.expr(" AND ".join(reference_tables)) & is_valid_event()
    return requests.withColumn("is_valid", is_valid).drop(*reference_tables)
