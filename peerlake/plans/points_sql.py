"""Reference SQL for the queries on review points."""

from peerlake.plans.shared_sql import POINTS_CHANGE_OF_NICKNAME

NET_TRANSFERS = """
WITH legs(peer1, peer2, points) AS (
    SELECT checking_peer, checked_peer, points_amount::BIGINT FROM transferred_points
    UNION ALL SELECT checked_peer, checking_peer, -points_amount::BIGINT FROM transferred_points
)
SELECT peer1, peer2, sum(points)::BIGINT AS points_amount
FROM legs WHERE peer1 <= peer2 GROUP BY ALL
"""

POINT_BALANCE = f"""
SELECT nickname AS peer, {POINTS_CHANGE_OF_NICKNAME} AS points_change FROM peers
"""

POINT_BALANCE_FROM_NET = POINT_BALANCE

POINT_BALANCE_HISTORY = """
WITH moves AS (
    SELECT p.checking_peer AS payee, c.peer AS payer, c.check_date AS day
    FROM p2p p JOIN checks c ON c.id = p.check_id WHERE p.state = 'Start'
), days(peer, check_date) AS (SELECT payee, day FROM moves UNION SELECT payer, day FROM moves)
SELECT peer, check_date,
       (SELECT count(*) FROM moves WHERE payee = peer AND day = check_date) AS earned,
       (SELECT count(*) FROM moves WHERE payer = peer AND day = check_date) AS paid,
       (SELECT count(*) FROM moves WHERE payee = peer AND day <= check_date)
           - (SELECT count(*) FROM moves WHERE payer = peer AND day <= check_date) AS balance
FROM days
"""

REVIEW_RINGS = """
WITH pays AS (
    SELECT checked_peer AS payer, checking_peer AS payee, sum(points_amount)::BIGINT AS points
    FROM transferred_points WHERE checked_peer <> checking_peer GROUP BY ALL HAVING points >= 2
)
SELECT a.payer AS peer1, b.payer AS peer2, c.payer AS peer3,
       least(a.points, b.points, c.points) AS ring_points
FROM pays a JOIN pays b ON b.payer = a.payee JOIN pays c ON c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
"""
