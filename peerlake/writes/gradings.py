"""Match automatic grading events to checks.

A request specifies a peer and a task but no check, so the check is resolved from earlier review
events. Each check is graded once: only the first Start and the first verdict after it are accepted.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.rules import first_matching_rule
from peerlake.functions.states import is_start, is_success, is_verdict
from peerlake.operators.joins import lookup
from peerlake.operators.timeline import highest, lowest
from peerlake.writes.batch import (
    ACCEPTED,
    GRADING,
    INVALID,
    RequestBatch,
    is_accepted,
    is_valid_event,
)
from peerlake.writes.history import History

_PEER_TASK_KEY = ["peer", "task"]

# Sentinel `seq` that orders stored events before every request.
_STORED_SEQ = -(2**63)


class GradingTarget(Enum):
    """Strategy for choosing which check of a peer and task a grading applies to."""

    LAST_REVIEWED = "last_reviewed"
    """The check with the most recently recorded review event, regardless of state."""

    LATEST_PASS = "latest_pass"
    """The check with the latest successful review by date and time, despite any later attempts."""

    def claim(self) -> Column:
        """Return a review event's ranking key. The highest key determines the target check."""
        if self is GradingTarget.LAST_REVIEWED:
            return F.struct("id", "check_id")
        return F.when(is_success(), F.struct("check_date", "time_s", "id", "check_id"))


def validate_gradings(
    batch: RequestBatch,
    history: History,
    added_reviews: DataFrame,
    max_id: int,
    target: GradingTarget,
) -> DataFrame:
    """Return grading requests with `outcome` and, if accepted, `row_id` and `applied_check_id`.

    `added_reviews` holds the batch's accepted review events, each visible from its `seq` onward.
    """
    requests = lookup(
        _with_targets(batch, history, added_reviews, target),
        _get_check_states(history, added_reviews),
        "target",
    ).withColumn("has_passed", F.expr("(passed_at < seq) IS TRUE"))

    is_eligible = is_valid_event() & F.col("has_passed")
    requests = batch.look_back(
        requests,
        [*_PEER_TASK_KEY, "target"],
        first_start=lowest(F.when(is_eligible & is_start(), F.col("seq"))),
        last_verdict=highest(F.when(is_eligible & is_verdict(), F.col("seq"))),
    )
    start_seq = F.least("stored_start", "first_start")
    is_closed = F.col("stored_verdict") | (F.col("last_verdict") > start_seq)
    rejection_rules = {
        INVALID: ~is_valid_event(),
        "review_not_passed": ~F.col("has_passed"),
        "grading_already_started": is_start() & start_seq.isNotNull(),
        "no_open_grading": is_verdict() & (start_seq.isNull() | is_closed),
    }
    validated = requests.withColumn(
        "outcome", first_matching_rule(rejection_rules, ACCEPTED)
    )
    return batch.number(validated, row_id=(is_accepted(), max_id)).select(
        *batch.rows.columns,
        "outcome",
        "row_id",
        F.when(is_accepted(), F.col("target")).alias("applied_check_id"),
    )


def _with_targets(
    batch: RequestBatch,
    history: History,
    added_reviews: DataFrame,
    target: GradingTarget,
) -> DataFrame:
    """Return each grading request with its `target` check as of its `seq`, or null if none."""
    stored = history.reviews.groupBy(_PEER_TASK_KEY).agg(
        F.max(target.claim()).alias("stored_claim")
    )
    timeline = batch.of_kind(GRADING).unionByName(
        added_reviews.select("seq", *_PEER_TASK_KEY, target.claim().alias("claim")),
        allowMissingColumns=True,
    )
    requests = batch.look_back(
        timeline, _PEER_TASK_KEY, added_claim=highest(F.col("claim"))
    )
    return lookup(requests.where("kind IS NOT NULL"), stored, _PEER_TASK_KEY).select(
        *batch.rows.columns,
        F.greatest("stored_claim", "added_claim")["check_id"].alias("target"),
    )


def _get_check_states(history: History, added_reviews: DataFrame) -> DataFrame:
    """Return, per check, the `seq` of its first successful review and its stored grading state."""
    event_seq = F.coalesce("seq", F.lit(_STORED_SEQ))
    is_review = F.col("is_review")
    return (
        history.events.unionByName(added_reviews, allowMissingColumns=True)
        .groupBy(F.col("check_id").alias("target"))
        .agg(
            F.min(F.when(is_review & is_success(), event_seq)).alias("passed_at"),
            F.min(F.when(~is_review & is_start(), event_seq)).alias("stored_start"),
            F.bool_or(~is_review & is_verdict()).alias("stored_verdict"),
        )
    )
