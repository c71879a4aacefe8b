"""Resolve which deliveries to load when acceptance depends on earlier deliveries.

A delivery *depends on* an earlier one that inserts a parent row it references, and *conflicts with*
an earlier one that inserts the same primary key. It loads if every dependency is satisfied by a
loaded delivery and no conflicting delivery has loaded.

Deliveries depend only on earlier ones, so exactly one set of verdicts is consistent. It is found by
fixed-point iteration, starting from the assumption that everything loads and propagating
corrections from there. Valid deliveries take a single pass regardless of their dependencies.

Some feeds converge slowly, such as rolling exports that each overlap several earlier ones. A
bounded batch of the earliest unresolved deliveries is therefore also resolved sequentially after
each pass. This bounds the number of passes for any feed, and one with few dependencies needs none.
"""

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlake.imports.records import KEY_COLUMNS
from peerlake.operators.hierarchy import products_to_roots
from peerlake.operators.sizing import materialize_coalesced, coalesce_if_small
from peerlake.sources.scratch import materialize_counted, materialize_with

# Maximum number of key usages, across deliveries, that one task resolves in a sequential batch.
IN_ORDER_USES = 4_000

# Traversing dependency chains costs about as much as a few passes, so it starts only after this
# many passes, unless many deliveries depend on another's verdict.
_PLAIN_PASSES = 3
_MANY_HANGING = 50


def find_key_violations(key_usages: DataFrame) -> DataFrame:
    """Return the keys that get a delivery rejected, and whether each `exists_already` by then.

    `key_usages` has one row per delivery and key, with the number of `copies` the delivery inserts
    and whether the key `is_stored`. A returned key is a duplicate if `copies` > 0, else missing.
    """
    loaded_before = _over_earlier_deliveries(
        F.bool_or(F.expr("copies > 0 AND verdict = 1"))
    )
    return (
        key_usages.join(
            _resolve_verdicts(_deduplicate_dependencies(key_usages)), "delivery_id"
        )
        .withColumn(
            "exists_already", F.col("is_stored") | loaded_before.eqNullSafe(True)
        )
        .where("copies + int(exists_already) != 1")
        .select("delivery_id", *KEY_COLUMNS, "copies", "exists_already")
    )


def _over_earlier_deliveries(aggregate: Column) -> Column:
    """Aggregate over a key's earlier deliveries. The window is bounded at one row per delivery."""
    window = Window.partitionBy(KEY_COLUMNS).orderBy("delivery_id")
    return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _deduplicate_dependencies(key_usages: DataFrame) -> DataFrame:
    """Collapse keys with identical usage across deliveries into one 128-bit hash key."""
    usage_columns = ["delivery_id", "copies", "is_stored"]
    hashes = {
        name: F.bit_xor(F.xxhash64(F.lit(name), *usage_columns)) for name in KEY_COLUMNS
    }
    return (
        key_usages.withColumn("copies", F.least("copies", F.lit(2)))
        .select(
            *usage_columns,
            *[
                h.over(Window.partitionBy(KEY_COLUMNS)).alias(n)
                for n, h in hashes.items()
            ],
        )
        .distinct()
    )


def _resolve_verdicts(dependencies: DataFrame) -> DataFrame:
    """Return (delivery_id, verdict), where the verdict is 1 for accepted and -1 for rejected.

    Each pass evaluates every delivery against the others' provisional verdicts, correcting at least
    the earliest wrong one. A correction propagates down its entire dependency chain at once. A
    delivery with several dependencies alternates between following the latest and the earliest.
    """
    dependencies, usage_count = materialize_counted(dependencies)
    dependencies = coalesce_if_small(dependencies, usage_count)
    provisional_df = dependencies.selectExpr("*", "1 AS verdict", "false AS is_final")
    if usage_count <= IN_ORDER_USES:
        return _resolve_earliest_sequentially(provisional_df)
    metrics = F.expr(
        "array(count(*), count_if(factor = -1), count_if(NOT is_final), count(parent))"
    )
    for iteration, parent_agg in enumerate(cycle([F.max, F.min])):
        links = _next_links(provisional_df, parent_agg)
        links, (link_count, flipped_count, unresolved_count, dependent_count) = (
            materialize_with(links, metrics)
        )
        links = coalesce_if_small(links, link_count)
        if not (flipped_count and unresolved_count):
            return links.selectExpr("node AS delivery_id", "guess * factor AS verdict")
        if dependent_count >= _MANY_HANGING or iteration >= _PLAIN_PASSES:
            links = links.drop("factor").join(products_to_roots(links), "node")
        verdicts = links.selectExpr(
            "node AS delivery_id", "guess * factor AS verdict", "is_final"
        )
        resolved_df = materialize_coalesced(
            _resolve_earliest_sequentially(dependencies.join(verdicts, "delivery_id"))
        )
        remaining_df = verdicts.join(resolved_df, "delivery_id", "left_anti")
        verdicts = remaining_df.union(resolved_df.withColumn("is_final", F.lit(True)))
        provisional_df = dependencies.join(verdicts, "delivery_id")


def _resolve_earliest_sequentially(provisional_df: DataFrame) -> DataFrame:
    """Return (delivery_id, verdict) for the earliest unresolved deliveries within `IN_ORDER_USES`.

    All preceding deliveries are final, so these verdicts are exact. Once a delivery has loaded,
    every key it uses is known to exist, whether it inserted the key or referenced it.
    """
    confirmed_loaded = _over_earlier_deliveries(
        F.bool_or(F.expr("copies > 0 AND verdict = 1 AND is_final"))
    )
    usage = F.struct(F.concat_ws(" ", *KEY_COLUMNS).alias("key"), "copies", "existed")
    sorted_deliveries = F.sort_array(F.collect_list(F.struct("delivery_id", "uses")))
    # The limit may truncate the last delivery, in which case it is deferred.
    complete_count = F.count("*") - (F.sum(F.size("uses")) > IN_ORDER_USES).cast("int")
    is_valid = (
        "use.copies + int(use.existed OR array_contains(loaded.keys, use.key)) = 1"
    )
    verdicts_sql = f"""aggregate(
        queue,
        named_struct('keys', CAST(array() AS array<string>), 'ids', CAST(array() AS array<bigint>)),
        (loaded, next) -> IF(
            forall(next.uses, use -> {is_valid}),
            named_struct(
                'keys', concat(loaded.keys, next.uses.key),
                'ids', array_append(loaded.ids, next.delivery_id)),
            loaded),
        loaded -> transform(
            queue.delivery_id, id -> struct(id, IF(array_contains(loaded.ids, id), 1, -1))))"""
    return (
        provisional_df.withColumn(
            "existed", F.col("is_stored") | confirmed_loaded.eqNullSafe(True)
        )
        .where("NOT is_final")
        .orderBy("delivery_id")
        .limit(IN_ORDER_USES + 1)
        .groupBy("delivery_id")
        .agg(F.collect_list(usage).alias("uses"))
        .agg(F.slice(sorted_deliveries, 1, complete_count.cast("int")).alias("queue"))
        .selectExpr(f"inline({verdicts_sql}) AS (delivery_id, verdict)")
    )


def _next_links(
    provisional_df: DataFrame, parent_agg: Callable[[Column], Column]
) -> DataFrame:
    """Return each delivery's `guess`, its correction `factor` and a `parent` that would flip it.

    A verdict `is_final` once it depends on no provisional verdict. It is then no longer a parent.
    """
    dependency_aggs = (
        "bool_or(is_fault) AS refuses",
        "bool_or(NOT is_fault) AS supports",
        "bool_and(is_certain) AS is_certain",
        "bool_or(is_certain AND is_fault) AS is_lost",
    )
    is_rejected = F.bool_or("refuses")
    is_recoverable = ~F.bool_or(F.expr("refuses AND (supports OR hinge IS NULL)"))
    parent = F.when(~is_rejected, parent_agg(F.col("hinge"))).when(
        is_recoverable, parent_agg(F.expr("IF(refuses, hinge, NULL)"))
    )
    return (
        _evaluate_key_usages(provisional_df, parent_agg)
        .selectExpr(
            "delivery_id AS node", "verdict AS guess", "hinge", "is_fault", "is_certain"
        )
        .groupBy("node", "guess", "hinge")
        .agg(*map(F.expr, dependency_aggs))
        .groupBy("node", "guess")
        .agg(
            parent.alias("parent"),
            (F.when(is_rejected, -1).otherwise(1) * F.col("guess")).alias("factor"),
            F.expr("bool_and(is_certain) OR bool_or(is_lost) AS is_final"),
        )
    )


def _evaluate_key_usages(
    provisional_df: DataFrame, parent_agg: Callable[[Column], Column]
) -> DataFrame:
    """Check each key usage for a violation (`is_fault`) and a delivery that can flip it (`hinge`)."""
    loaded_delivery_id = F.expr("IF(copies > 0 AND verdict = 1, delivery_id, NULL)")
    window_aggs = {
        "first_loaded": F.min(loaded_delivery_id),
        "last_loaded": F.max(loaded_delivery_id),
        "surely_loaded": F.max(F.when(F.col("is_final"), loaded_delivery_id)),
        "undecided": parent_agg(
            F.expr("IF(copies > 0 AND NOT is_final, delivery_id, NULL)")
        ),
    }
    is_certain = (
        "is_stored OR copies > 1 OR surely_loaded IS NOT NULL OR undecided IS NULL"
    )
    return provisional_df.withColumns(
        {n: _over_earlier_deliveries(agg) for n, agg in window_aggs.items()}
    ).selectExpr(
        "delivery_id",
        "verdict",
        "copies + int(is_stored OR last_loaded IS NOT NULL) != 1 AS is_fault",
        f"{is_certain} AS is_certain",
        f"""CASE WHEN {is_certain} THEN NULL
                 WHEN last_loaded IS NULL THEN undecided
                 WHEN first_loaded = last_loaded THEN last_loaded END AS hinge""",
    )
