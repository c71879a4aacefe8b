"""The stored checks and events used to validate a batch of writes.

One lookup fetches the checks by the batch's keys, and another fetches their events by check id.
All validation rules then run on this small subset.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.sizing import materialize_coalesced
from peerlake.sources.layouts import KeySet
from peerlake.sources.store import Lookup, Snapshot

# Lookups needed to load history by check id.
HISTORY_LOOKUPS: list[Lookup] = [
    ("checks", ["id"]),
    ("p2p", ["check_id"]),
    ("verter", ["check_id"]),
]

# Stored events that referenced a missing check whose id was later assigned to a request. They stay
# excluded so that outcomes don't depend on batch boundaries.
ORPHAN_EVENTS = "stray_events"

# Schema of a review or grading event joined to its check. Events from the batch also have a `seq`.
EVENT_DDL = (
    "is_review boolean, id bigint, check_id bigint, checking_peer string, state string, "
    "time_s int, peer string, task string, check_date date"
)


def union_stage_events(p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Union review and grading events, adding an `is_review` flag to distinguish them."""
    return p2p.withColumn("is_review", F.lit(True)).unionByName(
        verter.withColumn("is_review", F.lit(False)), allowMissingColumns=True
    )


def lookup_events(snapshot: Snapshot, check_ids: KeySet) -> DataFrame:
    return union_stage_events(
        snapshot.matching("p2p", check_ids), snapshot.matching("verter", check_ids)
    )


def drop_orphan_events(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    orphans = snapshot.table_or_empty(ORPHAN_EVENTS, events)
    return events.join(orphans, ["is_review", "id"], "left_anti")


def lookup_checks(
    snapshot: Snapshot, *key_dfs: DataFrame, is_large: bool = False
) -> DataFrame:
    """Return stored checks that match a row in any of `key_dfs` on all of that row's columns."""
    matches = [
        snapshot.matching("checks", KeySet(keys.distinct(), is_large))
        for keys in key_dfs
    ]
    return (
        reduce(DataFrame.union, matches).distinct() if len(matches) > 1 else matches[0]
    )


@dataclass(frozen=True)
class History:
    """A subset of checks and their stored events, enriched with the check's peer, task and date."""

    checks: DataFrame
    events: DataFrame

    @classmethod
    def of(
        cls, snapshot: Snapshot, checks: DataFrame, is_large: bool = False
    ) -> History:
        checks = checks.selectExpr("id AS check_id", "peer", "task", "check_date")
        checks = materialize_coalesced(checks)
        check_ids = KeySet(checks.select("check_id"), is_large)
        events = lookup_events(snapshot, check_ids).join(checks, "check_id")
        return cls(checks, materialize_coalesced(drop_orphan_events(snapshot, events)))

    @property
    def reviews(self) -> DataFrame:
        return self.events.where("is_review")
