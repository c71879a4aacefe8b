"""The `open_work` table of pending work. Its `waits_for` column takes one of three values:

- `review`: a reviewer's latest event for a peer and task is a Start. The row identifies the
  reviewer and the check that the verdict would apply to.
- `grading`: grading has started on a check but has no verdict.
- `xp`: a check has no award, although its latest review event is a Success, as is its latest
  grading event, if any.

Once tracking is enabled, every request batch and call updates `open_work` in the same commit as the
source tables. The delta is computed from the affected checks, without reading `open_work`. If
another job, such as an import, modifies the source tables, the next batch does a full rebuild.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from peerlake.functions.states import is_start, is_success, is_verdict
from peerlake.reports.outcomes import get_keyed_checks
from peerlake.schema import FAILURE, START, SUCCESS, TABLES
from peerlake.school import School
from peerlake.sources.layouts import KeySet
from peerlake.sources.store import Change, Lookup, Replace, Snapshot, Store, Upsert
from peerlake.sources.tables import literal_table
from peerlake.writes.history import History, union_stage_events, drop_orphan_events

OPEN_WORK = "open_work"

_COLUMNS = ["waits_for", "check_id", "checking_peer", "peer", "task", "check_date"]
_KEY = ["peer", "check_id", "waits_for", "checking_peer"]
_REVIEW_KEY = ["checking_peer", "peer", "task"]
_SOURCE_TABLES = ["checks", "p2p", "verter", "xp"]
_LOOKUPS: list[Lookup] = [(OPEN_WORK, ["peer"]), ("xp", ["check_id"])]


def track_open_work(store: Store) -> Snapshot:
    """Build `open_work` if it is missing or stale, enabling incremental updates from now on."""
    snapshot = store.snapshot()
    if not _is_current(snapshot):
        snapshot = snapshot.commit(
            {OPEN_WORK: Replace(open_work(_get_school_without_orphans(snapshot)))}
        )
    return snapshot.laid_out(_LOOKUPS)


def unfinished_work(store: Store, peer: str | None = None) -> DataFrame:
    """Return pending work on one peer's checks, or on all. Uses the stored table if up to date."""
    snapshot = store.snapshot()
    peer_filter = F.lit(True) if peer is None else F.col("peer") == peer
    if not _is_current(snapshot):
        school = _get_school_without_orphans(snapshot)
        return open_work(school.with_tables(checks=school.checks.where(peer_filter)))
    if peer is None:
        return snapshot.table(OPEN_WORK)
    key = KeySet(literal_table(store.spark, [{"peer": peer}], "peer string"))
    return snapshot.matching(OPEN_WORK, key).where(peer_filter)


def open_work(school: School) -> DataFrame:
    """Compute all pending work with one scan of each table. Events without a check are ignored."""
    checks = get_keyed_checks(school)
    p2p = _get_latest_reviewer_events(school.p2p)
    facts = _with_awards(union_stage_events(p2p, school.verter), school.xp)
    return _compute_delta(
        p2p.join(checks, "check_id"), facts, checks, is_old=None
    ).drop("is_done")


def build_open_work_change(
    snapshot: Snapshot,
    history: History,
    changes: Mapping[str, Change],
    is_large: bool = False,
) -> Change:
    """Build the `open_work` change for the rows a batch appends, given per table in `changes`.

    The history may contain only some of the checks for an award's peer and task. In that case the
    batch added no events to them, so their review state is unchanged and produces no delta.
    """
    new_rows = {
        name: (
            changes[name].rows
            if name in changes
            else snapshot.school.table(name).limit(0)
        )
        for name in _SOURCE_TABLES
    }
    if not _is_current(snapshot):
        school = _get_school_without_orphans(snapshot)
        updated_tables = {
            name: school.table(name).union(rows) for name, rows in new_rows.items()
        }
        return Replace(open_work(school.with_tables(**updated_tables)))

    checks = history.checks.union(new_rows["checks"])
    awards = snapshot.matching("xp", KeySet(checks.select("check_id"), is_large))
    stored_facts = _with_awards(history.events, awards).withColumn(
        "is_old", F.lit(True)
    )
    new_reviews = new_rows["p2p"].join(checks, "check_id")
    new_facts = _with_awards(
        union_stage_events(new_rows["p2p"], new_rows["verter"]), new_rows["xp"]
    )
    delta = _compute_delta(
        stored_facts.where("is_review").unionByName(
            new_reviews, allowMissingColumns=True
        ),
        stored_facts.unionByName(new_facts, allowMissingColumns=True),
        checks,
        F.col("is_old"),
    )
    return Upsert(delta, _KEY, removes="is_done")


def _get_latest_reviewer_events(p2p: DataFrame) -> DataFrame:
    """Return the latest event per reviewer and check, the only review events `open_work` needs.

    Open reviews and pending awards use the same columns, so they share one scan and shuffle.
    The state is encoded as an integer because a string would force a sort-based aggregation.
    """
    states = F.lit([START, SUCCESS, FAILURE])
    state_code = F.array_position(states, F.col("state")).cast("int")
    return (
        p2p.where("check_id IS NOT NULL")
        .groupBy("check_id", "checking_peer")
        .agg(
            F.max("id").alias("id"),
            F.get(states, F.max_by(state_code, "id") - 1).alias("state"),
        )
    )


def _with_awards(events: DataFrame, xp: DataFrame) -> DataFrame:
    awards = xp.selectExpr("check_id", "true AS is_award")
    return events.unionByName(awards, allowMissingColumns=True)


def _compute_delta(
    reviews: DataFrame, facts: DataFrame, checks: DataFrame, is_old: Column | None
) -> DataFrame:
    """Diff pending work against a baseline built from the `is_old` rows, or an empty one if None.

    `reviews` holds events with their check's peer, task and date, and `facts` holds all events and
    awards. Removed rows are flagged with `is_done`. Both versions come from the same two
    aggregations, which use only numbers and flags to avoid sort-based aggregation.
    """

    def diff_states(
        grouped: GroupedData, *state_fns: Callable[[Column], Column]
    ) -> DataFrame:
        """Return the `item` values removed or added per group for each of `state_fns`."""
        stack_exprs = []
        for state_fn in state_fns:
            after = state_fn(F.lit(True))
            if is_old is None:
                stack_exprs += [after, F.lit(False)]
            else:
                before = state_fn(is_old)
                removed, added = (
                    F.when(~before.eqNullSafe(after), state)
                    for state in (before, after)
                )
                stack_exprs += [removed, F.lit(True), added, F.lit(False)]
        names = [f"_side_{i}" for i in range(len(stack_exprs))]
        items = F.stack(F.lit(len(stack_exprs) // 2), *names).alias("item", "is_done")
        return (
            grouped.agg(*[expr.alias(name) for expr, name in zip(stack_exprs, names)])
            .where(F.coalesce(*names[::2]).isNotNull())
            .select("*", items)
            .where("item IS NOT NULL")
        )

    review_delta = diff_states(
        reviews.groupBy(_REVIEW_KEY), _find_open_review
    ).selectExpr("'review' AS waits_for", *_REVIEW_KEY, "item.*", "is_done")
    check_delta = (
        diff_states(
            facts.groupBy("check_id"), _flag_pending_grading, _flag_pending_award
        )
        .join(checks, "check_id")
        .groupBy("check_id", F.col("item").alias("waits_for"), "is_done")
        .agg(*[F.max(name).alias(name) for name in ("peer", "task", "check_date")])
        .where("peer IS NOT NULL")
    )
    return review_delta.unionByName(check_delta, allowMissingColumns=True).select(
        *_COLUMNS, "is_done"
    )


def _find_open_review(counts: Column) -> Column:
    """Return a review key's check awaiting a verdict, if any, using events where `counts` is true."""
    check_id = F.when(counts, F.col("check_id"))
    check = F.struct(
        F.max(check_id).alias("check_id"),
        F.max_by("check_date", check_id).alias("check_date"),
    )
    return F.when(F.max_by(is_start(), F.when(counts, F.col("id"))), check)


def _flag_pending_grading(counts: Column) -> Column:
    is_grading = counts & ~F.col("is_review")
    has_verdict = F.bool_or(is_grading & is_verdict()).eqNullSafe(True)
    return F.when(F.bool_or(is_grading & is_start()) & ~has_verdict, "grading")


def _flag_pending_award(counts: Column) -> Column:
    def has_passed(stage_filter: Column) -> Column:
        return F.max_by(is_success(), F.when(counts & stage_filter, F.col("id")))

    is_review = F.col("is_review")
    is_eligible = has_passed(is_review) & ~has_passed(~is_review).eqNullSafe(False)
    return F.when(is_eligible & (F.count_if(counts & F.col("is_award")) == 0), "xp")


def _is_current(snapshot: Snapshot) -> bool:
    last_change = max(snapshot.tables[name].changed_at for name in _SOURCE_TABLES)
    return (
        OPEN_WORK in snapshot.tables
        and snapshot.tables[OPEN_WORK].changed_at >= last_change
    )


def _get_school_without_orphans(snapshot: Snapshot) -> School:
    """Return the school's tables without the orphan events that request validation ignores."""
    school = snapshot.school
    return _with_events(
        school,
        drop_orphan_events(snapshot, union_stage_events(school.p2p, school.verter)),
    )


def _with_events(school: School, events: DataFrame) -> School:
    return school.with_tables(
        p2p=events.where("is_review").select(TABLES["p2p"].columns),
        verter=events.where("NOT is_review").select(TABLES["verter"].columns),
    )
