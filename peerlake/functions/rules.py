"""Evaluate named rules to derive outcomes and violations. A null condition counts as false."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerlake.schema import Domain


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first matching rule, or `default` if none match."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in rules.items()], F.lit(default)
    )


def explode_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Explode the names of all matching rules into one row each."""
    names = F.array(*[F.when(condition, name) for name, condition in rules.items()])
    return F.explode(F.array_compact(names))


def broken_domain(domain: Domain, value: str) -> Column:
    """Return the domain's rule name if the value violates it, else null. Nulls always pass."""
    if domain.choices:
        return F.when(~F.col(value).cast("string").isin(*domain.choices), domain.rule)
    return F.when(F.length(value) > domain.max_length, domain.rule)
