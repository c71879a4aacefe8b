"""Predicates on the `state` column of reviews, gradings and badge swipes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.schema import ENTRY, EXIT, FAILURE, START, SUCCESS


def is_start() -> Column:
    return F.col("state") == START


def is_success() -> Column:
    return F.col("state") == SUCCESS


def is_failure() -> Column:
    return F.col("state") == FAILURE


def is_verdict() -> Column:
    return F.col("state").isin(SUCCESS, FAILURE)


def is_entry() -> Column:
    return F.col("state") == ENTRY


def is_exit() -> Column:
    return F.col("state") == EXIT


def is_entry_or_exit() -> Column:
    return F.col("state").isin(ENTRY, EXIT)
