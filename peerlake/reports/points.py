"""Reports on review points, which the reviewed peer pays to the reviewer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.functions.states import is_start
from peerlake.operators.graph import directed_triangles
from peerlake.reports.outcomes import get_keyed_checks
from peerlake.reports.roster import sum_per_peer
from peerlake.school import School


def get_review_payments(school: School) -> DataFrame:
    """Return one row per review Start event (a one-point payment), with its payer and date."""
    return (
        school.p2p.where(is_start())
        .join(get_keyed_checks(school), "check_id")
        .select(
            "id", "checking_peer", F.col("peer").alias("checked_peer"), "check_date"
        )
    )


def net_transfers(school: School) -> DataFrame:
    """Return the net points peer1 received from peer2, per pair. peer1's name sorts first."""
    amount = F.col("points_amount").cast("bigint")
    receiver = F.col("checking_peer")
    payer = F.col("checked_peer")
    signed_amount = (
        F.when(receiver < payer, amount).when(receiver > payer, -amount).otherwise(0)
    )
    return school.transferred_points.groupBy(
        F.least(receiver, payer).alias("peer1"),
        F.greatest(receiver, payer).alias("peer2"),
    ).agg(F.sum(signed_amount).alias("points_amount"))


def get_point_changes(
    transfers: DataFrame,
    receiver_col: str = "checking_peer",
    payer_col: str = "checked_peer",
) -> DataFrame:
    """Unpivot each transfer into credit and debit (peer, points_change) rows in a single scan."""
    amount = F.col("points_amount").cast("bigint")
    point_changes = F.stack(
        F.lit(2), F.col(receiver_col), amount, F.col(payer_col), -amount
    )
    return transfers.select(point_changes.alias("peer", "points_change"))


def point_balance(school: School) -> DataFrame:
    """Return each peer's point balance (received minus paid), highest first."""
    balances = sum_per_peer(school, get_point_changes(school.transferred_points))
    return balances.orderBy(F.desc("points_change"), "peer")


def point_balance_from_net(school: School) -> DataFrame:
    """Compute `point_balance` from `net_transfers`, breaking ties by descending peer name."""
    balances = sum_per_peer(
        school, get_point_changes(net_transfers(school), "peer1", "peer2")
    )
    return balances.orderBy(F.desc("points_change"), F.desc("peer"))


def point_balance_history(school: School) -> DataFrame:
    """Return each peer's daily points earned, paid and running balance from the review log."""
    point_changes = get_review_payments(school).selectExpr(
        "check_date",
        "stack(2, checking_peer, 1, 0, checked_peer, 0, 1) AS (peer, earned, paid)",
    )
    daily = point_changes.groupBy("peer", "check_date").agg(
        F.sum("earned").alias("earned"), F.sum("paid").alias("paid")
    )
    # One row per peer and day, so window partition size is bounded by the number of days.
    running_window = Window.partitionBy("peer").orderBy("check_date")
    return daily.withColumn(
        "balance", F.sum(F.col("earned") - F.col("paid")).over(running_window)
    )


def review_rings(school: School, min_points: int) -> DataFrame:
    """Find payment cycles in which peer1 pays peer2, peer2 pays peer3 and peer3 pays peer1.

    Each edge totals at least `min_points`, and `ring_points` is the minimum edge weight.
    Each cycle is rotated so that peer1 is the name that sorts first.
    """
    payments = (
        school.transferred_points.where("checked_peer != checking_peer")
        .groupBy(
            F.col("checked_peer").alias("src"), F.col("checking_peer").alias("dst")
        )
        .agg(F.sum("points_amount").alias("weight"))
        .where(F.col("weight") >= min_points)
    )
    rotations = [
        F.struct(
            *[
                F.col(node).alias(f"peer{position}")
                for position, node in enumerate(order, 1)
            ]
        )
        for order in ("abc", "bca", "cab")
    ]
    return (
        directed_triangles(payments)
        .select(F.least(*rotations).alias("ring"), F.col("weight").alias("ring_points"))
        .select("ring.*", "ring_points")
    )
