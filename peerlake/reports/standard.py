"""Registry of the seventeen standard reports and the parameters for running them as a batch."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, time

from pyspark.sql import DataFrame

from peerlake.reports import (
    attendance,
    blocks,
    curriculum,
    experience,
    points,
    progress,
    social,
)
from peerlake.school import School


@dataclass(frozen=True)
class ReportParameters:
    """Arguments for the seven parameterised standard reports."""

    campus_day: date
    finished_block: str
    compared_blocks: tuple[str, str]
    passed_tasks: tuple[str, str]
    unpassed_task: str
    min_good_awards: int = 3
    early_before: time = time(9)
    min_early_entries: int = 5
    min_exits: int = 5
    exit_days: int = 30
    today: date = field(default_factory=date.today)


def standard_reports(
    params: ReportParameters,
) -> dict[str, Callable[[School], DataFrame]]:
    """Return the standard reports keyed by name, with their parameters bound."""
    return {
        "net_transfers": points.net_transfers,
        "xp_awards": experience.xp_awards,
        "stayed_on_campus": lambda school: attendance.stayed_on_campus(
            school, params.campus_day
        ),
        "point_balance": points.point_balance,
        "point_balance_from_net": points.point_balance_from_net,
        "top_task_per_day": progress.top_task_per_day,
        "block_finishers": lambda school: blocks.block_finishers(
            school, params.finished_block
        ),
        "recommended_reviewers": social.recommended_reviewers,
        "block_participation": lambda school: blocks.block_participation(
            school, *params.compared_blocks
        ),
        "birthday_outcomes": progress.birthday_outcomes,
        "passed_two_not_third": lambda school: progress.passed_two_not_third(
            school, *params.passed_tasks, params.unpassed_task
        ),
        "prerequisite_depth": curriculum.prerequisite_depth,
        "lucky_days": lambda school: experience.lucky_days(
            school, params.min_good_awards
        ),
        "xp_leaders": experience.xp_leaders,
        "early_arrivers": lambda school: attendance.early_arrivers(
            school, params.early_before, params.min_early_entries
        ),
        "frequent_leavers": lambda school: attendance.frequent_leavers(
            school, params.min_exits, params.exit_days, params.today
        ),
        "early_entry_share": attendance.early_entry_share,
    }
