"""Reference SQL for the output of incremental jobs, expressed as a full batch recomputation."""

from peerlake.plans.progress_sql import TOP_TASK_PER_DAY
from peerlake.plans.writes_sql import VALIDATED_AWARDS

MERGE_LATE_BADGES = """
SELECT peer, visit_date, count(*) FILTER (state = 1) AS entries,
       count(*) FILTER (state = 2) AS exits,
       count(*) FILTER (state IS NULL OR state NOT IN (1, 2)) AS unknown_swipes,
       min(time_s) FILTER (state = 1) AS first_entry_s,
       max(time_s) FILTER (state = 2) AS last_exit_s
FROM time_tracking GROUP BY ALL
"""

STREAM_XP = VALIDATED_AWARDS

STREAM_LEDGER = """
SELECT checking_peer, c.peer AS checked_peer, count(*) AS points_amount,
       max(check_date) AS last_check_date
FROM p2p JOIN checks c ON c.id = check_id WHERE state = 'Start' GROUP BY ALL
"""

STREAM_CAMPUS_PRESENCE = """
SELECT peer, state = 1 AS is_inside, visit_date AS last_date, time_s AS last_time_s,
       count(*) OVER (PARTITION BY peer) AS swipes
FROM time_tracking WHERE state IN (1, 2)
QUALIFY row_number() OVER (PARTITION BY peer ORDER BY visit_date DESC, time_s DESC, id DESC) = 1
"""

STREAM_CHECK_OUTCOMES = """
WITH states AS (
    SELECT check_id, coalesce(r, []) AS reviews, coalesce(g, []) AS gradings
    FROM (SELECT check_id, list(state) AS r FROM p2p GROUP BY ALL)
    FULL JOIN (SELECT check_id, list(state) AS g FROM verter GROUP BY ALL) USING (check_id)
)
SELECT check_id, len(reviews) AS review_events, len(gradings) AS grading_events,
       list_contains(reviews, 'Success')
           AND (len(gradings) = 0 OR list_contains(gradings, 'Success')) AS succeeded,
       list_contains(reviews || gradings, 'Failure') AS failed
FROM states
"""

STREAM_TOP_TASK_PER_DAY = TOP_TASK_PER_DAY
