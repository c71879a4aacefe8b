"""Reference SQL for the write queries in which no request depends on another's outcome."""

VALIDATED_AWARDS = """
SELECT r.seq, r.check_id, r.xp_amount, c.peer,
       CASE WHEN c.id IS NULL OR r.xp_amount IS NULL THEN 'invalid_request'
            WHEN c.id IN (
                SELECT check_id FROM p2p GROUP BY ALL HAVING arg_max(state, id) != 'Success'
                UNION
                SELECT check_id FROM verter GROUP BY ALL HAVING arg_max(state, id) != 'Success'
            ) THEN 'check_not_successful'
            WHEN r.xp_amount > t.max_xp THEN 'xp_over_cap'
            ELSE 'accepted' END AS outcome
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'xp') r
LEFT JOIN checks c ON c.id = r.check_id LEFT JOIN tasks t ON t.title = c.task
"""

ADMIT_XP = f"SELECT seq, check_id, xp_amount, outcome FROM ({VALIDATED_AWARDS})"

ASSIGN_IDS = """
WITH targets(kind, table_name, highest) AS (
    SELECT 'review', 'p2p', max(id) FROM p2p
    UNION ALL SELECT 'grading', 'verter', max(id) FROM verter
    UNION ALL SELECT 'xp', 'xp', max(id) FROM xp
)
SELECT DISTINCT seq, table_name,
       coalesce(highest, 0) + dense_rank() OVER (PARTITION BY kind ORDER BY seq) AS new_id
FROM requests JOIN targets USING (kind)
"""

REPAIR_LEDGER = """
WITH due AS (
    SELECT e.checking_peer, c.peer AS checked_peer, count(*) AS points, min(e.id) AS first_start
    FROM p2p e JOIN checks c ON c.id = e.check_id WHERE e.state = 'Start' GROUP BY ALL
),
repaired AS (
    SELECT id, checking_peer, checked_peer, points_amount::BIGINT AS old_amount,
           CASE WHEN id = min(id) OVER (PARTITION BY checking_peer, checked_peer)
                THEN points END AS new_amount
    FROM transferred_points LEFT JOIN due USING (checking_peer, checked_peer)
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM transferred_points)
               + row_number() OVER (ORDER BY first_start),
           checking_peer, checked_peer, NULL, points
    FROM due ANTI JOIN transferred_points USING (checking_peer, checked_peer)
)
SELECT *, CASE WHEN old_amount IS NULL THEN 'inserted'
               WHEN new_amount IS NULL THEN 'deleted'
               WHEN old_amount != new_amount THEN 'updated'
               ELSE 'unchanged' END AS action
FROM repaired
"""
