"""A batch of write requests, prepared for validation in `seq` order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.functions.clock import is_time_of_day
from peerlake.functions.states import is_start, is_verdict
from peerlake.operators.places import ORDINAL, count_preceding, with_ordinals
from peerlake.operators.sizing import coalesce_if_small
from peerlake.operators.timeline import (
    RunningAggregate,
    fits_one_task,
    in_hot_group,
    look_back,
    total,
)
from peerlake.sources.scratch import materialize, materialize_with

REVIEW = "review"
GRADING = "grading"
AWARD = "xp"

# Target table for each kind of request.
TARGET_TABLES = {REVIEW: "p2p", GRADING: "verter", AWARD: "xp"}

ACCEPTED = "accepted"
INVALID = "invalid_request"


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def is_valid_event() -> Column:
    """Return whether a review or grading request has a valid state and time of day. Never null."""
    return ((is_start() | is_verdict()) & is_time_of_day("time_s")).eqNullSafe(True)


@dataclass(frozen=True)
class RequestBatch:
    """Deduplicated requests, profiled once so ordered scans know whether to split skewed groups.

    `rows` includes each request's ordinal in `seq` order.
    """

    rows: DataFrame
    kinds: frozenset[str]
    is_large: bool
    has_hot_subject: bool

    @classmethod
    def of(
        cls, spark: SparkSession, requests: DataFrame, is_gapless: bool = False
    ) -> RequestBatch:
        """Build a batch. If `is_gapless`, `seq` has no gaps or duplicates and is the ordinal."""
        kind_col = F.col("kind")
        counts = F.array(
            F.count("*"), *[F.count_if(kind_col == kind) for kind in TARGET_TABLES]
        )
        if is_gapless:
            numbered = requests.withColumn(ORDINAL, F.col("seq"))
        else:
            numbered = with_ordinals(requests, "seq", distinct=True)
        rows, (row_count, *kind_counts) = materialize_with(numbered, counts, spark)
        key_hash = F.expr(
            f"IF(kind = '{AWARD}', xxhash64(check_id), xxhash64(peer, task))"
        )
        is_large = not fits_one_task(spark, row_count)
        return cls(
            coalesce_if_small(rows, row_count),
            kinds=frozenset(
                kind for kind, count in zip(TARGET_TABLES, kind_counts) if count
            ),
            is_large=is_large,
            has_hot_subject=is_large and in_hot_group(rows, [key_hash]) is not False,
        )

    def of_kind(self, kind: str) -> DataFrame:
        return self.rows.where(F.col("kind") == kind)

    def look_back(
        self, rows: DataFrame, keys: Sequence[str], **folds: RunningAggregate
    ) -> DataFrame:
        """Aggregate the preceding rows per group. Each group must fall within one (peer, task)."""
        return look_back(rows, keys, ["seq"], folds, self.has_hot_subject)

    def number(self, rows: DataFrame, **id_specs: tuple[Column, int]) -> DataFrame:
        """Assign consecutive ids above an offset to rows matching a condition, in `seq` order.

        Each keyword maps a new column name to its (condition, offset). Other rows get null.
        """
        conditions = {name: condition for name, (condition, _) in id_specs.items()}
        if self.is_large:
            with_counts = count_preceding(materialize(rows), conditions)
        else:
            running_aggs = {
                name: total(condition) for name, condition in conditions.items()
            }
            with_counts = look_back(rows, ["kind"], ["seq"], running_aggs, split=False)
        return with_counts.withColumns(
            {
                name: F.when(condition, F.col(name) + offset + 1)
                for name, (condition, offset) in id_specs.items()
            }
        )
