"""Spark SQL interface to the stored tables and the standard reports.

    run(school, "SELECT * FROM block_finishers('K') JOIN point_balance() USING (peer)")

Reports are registered as SQL table functions, which Spark inlines into the calling query.
Parameterised reports are short queries over the same building blocks as their Python equivalents.
"""

import re
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame

from peerlake.functions.titles import BLOCK_SUFFIX_PATTERN, REGEX_SPECIALS
from peerlake.parallel import in_parallel
from peerlake.reports import (
    attendance,
    curriculum,
    experience,
    outcomes,
    points,
    progress,
    social,
)
from peerlake.schema import ENTRY, EXIT, TABLES
from peerlake.school import School

_BASE_VIEWS = (
    outcomes.check_outcomes,
    outcomes.first_passes,
    experience.good_awards_per_day,
)

_PARAMETERLESS_REPORTS = (
    curriculum.prerequisite_depth,
    social.recommended_reviewers,
    points.net_transfers,
    points.point_balance,
    points.point_balance_from_net,
    experience.xp_awards,
    experience.xp_leaders,
    progress.top_task_per_day,
    progress.birthday_outcomes,
    attendance.early_entry_share,
)


def _build_block_predicate(title_expr: str, block_expr: str) -> str:
    escaped_block = rf"regexp_replace({block_expr}, r'{REGEX_SPECIALS}', r'\\$0')"
    return f"{title_expr} RLIKE concat('(?is)^', {escaped_block}, '{BLOCK_SUFFIX_PATTERN}')"


_PARAMETERISED_REPORTS = {
    "stayed_on_campus(day DATE)": f"""
        SELECT peer FROM time_tracking
        WHERE visit_date = day
        GROUP BY peer
        HAVING count_if(state = {ENTRY}) > 0 AND count_if(state = {EXIT}) = 0
    """,
    "block_finishers(block STRING)": f"""
        SELECT peer, passed_date AS finish_date
        FROM first_passes
        SEMI JOIN (SELECT max(title) AS task FROM tasks WHERE {_build_block_predicate("title", "block")})
        USING (task)
        ORDER BY finish_date, peer
    """,
    "block_participation(block1 STRING, block2 STRING)": f"""
        SELECT count_if(one) AS started_block1,
               count_if(two) AS started_block2,
               count_if(one AND two) AS started_both,
               count_if(NOT (one OR two)) AS started_neither
        FROM (
            SELECT bool_or(one) AS one, bool_or(two) AS two
            FROM (
                SELECT nickname AS peer, false AS one, false AS two FROM peers
                UNION ALL
                SELECT peer, {_build_block_predicate("task", "block1")}, {_build_block_predicate("task", "block2")}
                FROM checks
            )
            GROUP BY peer
        )
    """,
    "passed_two_not_third(task1 STRING, task2 STRING, task3 STRING)": """
        SELECT peer
        FROM (
            SELECT peer, task = task1 AS one, task = task2 AS two, task = task3 AS three
            FROM check_outcomes
            WHERE succeeded AND task IN (task1, task2, task3)
        )
        GROUP BY peer
        HAVING bool_or(one) AND bool_or(two) AND NOT bool_or(three)
    """,
    "lucky_days(min_awards BIGINT)": """
        SELECT * FROM good_awards_per_day WHERE good_awards >= min_awards
    """,
    "early_arrivers(before_time STRING, min_entries BIGINT)": f"""
        SELECT * FROM (
            SELECT peer, count(*) AS early_entries
            FROM time_tracking
            WHERE state = {ENTRY}
              AND time_s < CAST(CAST(before_time AS INTERVAL HOUR TO SECOND) AS INT)
            GROUP BY peer
        )
        WHERE early_entries >= min_entries
    """,
    "frequent_leavers(min_exits BIGINT, days INT, today DATE DEFAULT current_date())": f"""
        SELECT * FROM (
            SELECT peer, count(*) AS exits
            FROM time_tracking
            WHERE state = {EXIT} AND visit_date BETWEEN date_sub(today, days) AND today
            GROUP BY peer
        )
        WHERE exits >= min_exits
    """,
}

_VIEWS = {report.__name__: report for report in _PARAMETERLESS_REPORTS + _BASE_VIEWS}
_FUNCTIONS = {
    f"{r.__name__}()": f"SELECT * FROM {r.__name__}" for r in _PARAMETERLESS_REPORTS
}
_FUNCTIONS |= _PARAMETERISED_REPORTS


def run(
    school: School, statement: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL statement, registering only the tables and reports that it references."""
    register(school, _names_in(statement))
    return school.spark.sql(statement, args=args)


def register(school: School, names: Collection[str] | None = None) -> None:
    """Register tables as temporary views and reports as temporary table functions.

    Everything is registered unless `names` is given. The definitions are session-scoped and stay
    bound to this snapshot of the school. Registering `prerequisite_depth`, `recommended_reviewers`
    or `birthday_outcomes` triggers some eager computation.
    """
    functions = {
        signature: body
        for signature, body in _FUNCTIONS.items()
        if names is None or signature.partition("(")[0] in names
    }
    referenced = set(TABLES if names is None else names).union(
        *map(_names_in, functions.values())
    )

    def register_view(name: str) -> None:
        df = school.table(name) if name in TABLES else _VIEWS[name](school)
        df.createOrReplaceTempView(name)

    in_parallel(school.spark, register_view, referenced & {*TABLES, *_VIEWS})
    for signature, body in functions.items():
        school.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {body}"
        )


def _names_in(sql: str) -> set[str]:
    return set(re.findall(r"\w+", sql.lower()))
