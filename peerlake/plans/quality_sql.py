"""Reference SQL for the audits of stored tables."""

from peerlake.plans.curriculum_sql import PREREQUISITE_DEPTH
from peerlake.plans.shared_sql import OUTCOMES_CTE

AUDIT_TASK_TREE = f"""
SELECT title AS task, 'unreachable' AS rule FROM tasks
WHERE title NOT IN (SELECT task FROM ({PREREQUISITE_DEPTH}))
UNION ALL
SELECT title, 'several_roots' FROM tasks WHERE parent_task IS NULL QUALIFY count(*) OVER () > 1
"""

AUDIT_STAGE_PAIRS = """
WITH sound(states) AS (VALUES (['Start']), (['Start', 'Success']), (['Start', 'Failure'])),
opened AS (
    SELECT c.id, c.peer, c.task, checking_peer FROM checks c JOIN p2p ON check_id = c.id
    GROUP BY ALL HAVING count(*) = count(*) FILTER (state = 'Start')
)
SELECT id AS check_id, 'no_review' AS rule FROM checks WHERE id NOT IN (SELECT check_id FROM p2p)
UNION
SELECT check_id, 'bad_review' FROM p2p WHERE check_id IN (SELECT id FROM checks) GROUP BY check_id
HAVING list(state ORDER BY id) NOT IN (FROM sound) OR count(DISTINCT checking_peer) > 1
UNION
SELECT check_id, 'bad_grading' FROM verter WHERE check_id IN (SELECT id FROM checks)
GROUP BY check_id HAVING list(state ORDER BY id) NOT IN (FROM sound)
UNION
SELECT a.id, 'several_open' FROM opened a JOIN opened b USING (peer, task, checking_peer)
WHERE a.id != b.id
"""

AUDIT_GRADER_GATE = """
SELECT v.id AS verter_id, v.check_id,
       (SELECT arg_max(p.state, p.id) FROM p2p p WHERE p.check_id = v.check_id) AS review_state
FROM verter v WHERE v.check_id NOT IN (SELECT check_id FROM p2p WHERE state = 'Success')
"""

AUDIT_LEDGER = """
WITH started AS (
    SELECT checking_peer, c.peer AS checked_peer, count(*) AS reviews
    FROM p2p JOIN checks c ON c.id = check_id WHERE state = 'Start' GROUP BY ALL
), booked AS (
    SELECT checking_peer, checked_peer, count(*) AS copies, sum(points_amount)::BIGINT AS points
    FROM transferred_points GROUP BY ALL
)
SELECT checking_peer, checked_peer, coalesce(reviews, 0) AS review_count,
       coalesce(copies, 0) AS ledger_rows, coalesce(points, 0) AS ledger_points
FROM started FULL JOIN booked USING (checking_peer, checked_peer)
WHERE review_count != ledger_points OR ledger_rows > 1
"""

AUDIT_XP = f"""
WITH {OUTCOMES_CTE}
SELECT id AS xp_id, check_id, 'check_not_successful' AS rule FROM xp
WHERE check_id NOT IN (SELECT id FROM outcomes WHERE succeeded)
UNION ALL
SELECT xp.id, check_id, 'xp_over_cap'
FROM xp JOIN checks c ON c.id = check_id JOIN tasks ON title = task WHERE xp_amount > max_xp
"""

AUDIT_ATTENDANCE = """
SELECT peer, visit_date, count(*) FILTER (state = 1) AS entries,
       count(*) FILTER (state = 2) AS exits
FROM time_tracking GROUP BY ALL HAVING entries != exits
"""
