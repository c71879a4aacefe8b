"""Validation of XP awards.

An award is rejected if its check's latest review or grading event is not a Success, or if it
exceeds the task's XP cap. A stage with no events does not block an award. Awards are validated
independently, and negative and duplicate ones are accepted. `audit_xp` applies stricter rules
afterwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.functions.rules import first_matching_rule
from peerlake.functions.states import is_success
from peerlake.operators.joins import lookup
from peerlake.operators.timeline import Split, highest, look_back
from peerlake.writes.batch import ACCEPTED, INVALID
from peerlake.writes.history import History


def _build_event_facts() -> dict[str, Column]:
    """Build per-event expressions that give a check's state when aggregated with max."""
    is_review = F.col("is_review")
    event = F.struct("id", is_success().alias("passed"))
    return {
        "subject": F.when(F.isnotnull("task"), F.struct("peer", "task")),
        "last_review": F.when(is_review, event),
        "last_grading": F.when(~is_review, event),
    }


def validate_awards(
    awards: DataFrame,
    history: History,
    tasks: DataFrame,
    added_events: DataFrame | None = None,
    split: Split = True,
) -> DataFrame:
    """Add `outcome` and the check's peer (`check_peer`) to `awards` (check_id, xp_amount, ...).

    If `added_events` is given, both it and `awards` need a `seq` column, and each award is also
    validated against the added events that precede it.
    """
    facts = _build_event_facts()
    stored_facts = (
        history.checks.unionByName(history.events, allowMissingColumns=True)
        .groupBy("check_id")
        .agg(*[F.max(fact).alias(name) for name, fact in facts.items()])
    )
    if added_events is None:
        enriched = lookup(awards, stored_facts, "check_id")
    else:
        enriched = lookup(
            _with_added_facts(awards, added_events, split), stored_facts, "check_id"
        )
        enriched = enriched.withColumns(
            {name: F.greatest(name, f"added_{name}") for name in facts}
        )

    rejection_rules = {
        INVALID: F.expr("subject IS NULL OR xp_amount IS NULL"),
        "check_not_successful": F.expr(
            "NOT (last_review.passed AND last_grading.passed)"
        ),
        "xp_over_cap": F.expr("xp_amount > max_xp"),
    }
    xp_caps = tasks.select("title", "max_xp")
    return lookup(
        enriched.withColumn("title", F.col("subject.task")), xp_caps, "title"
    ).select(
        *awards.columns,
        first_matching_rule(rejection_rules, ACCEPTED).alias("outcome"),
        F.col("subject.peer").alias("check_peer"),
    )


def _with_added_facts(
    awards: DataFrame, added_events: DataFrame, split: Split
) -> DataFrame:
    facts = _build_event_facts()
    events = added_events.select(
        "seq", "check_id", *[f.alias(name) for name, f in facts.items()]
    )
    timeline = awards.withColumn("is_award", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    running_aggs = {f"added_{name}": highest(F.col(name)) for name in facts}
    return (
        look_back(timeline, ["check_id"], ["seq"], running_aggs, split)
        .where("is_award")
        .select(*awards.columns, *running_aggs)
    )
