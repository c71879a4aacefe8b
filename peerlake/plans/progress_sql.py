"""Reference SQL for the queries on checks, check outcomes and XP."""

from peerlake.plans.shared_sql import (
    BLOCK_OF_TASK,
    OUTCOMES_CTE,
    PASSES_CTE,
    POINTS_CHANGE_OF_NICKNAME,
)

_BIRTHDAY_CTE = f"""{OUTCOMES_CTE},
on_birthday AS (
    SELECT o.* FROM outcomes o JOIN peers p ON p.nickname = o.peer
    WHERE strftime(o.check_date, '%m-%d') = strftime(p.birthday, '%m-%d')
)"""

CHECK_OUTCOMES = f"""
WITH {OUTCOMES_CTE}
SELECT id AS check_id, peer, task, check_date, succeeded, failed,
       NOT succeeded AND NOT failed AS pending
FROM outcomes
"""

TOP_TASK_PER_DAY = """
SELECT check_date, task, count(*) AS check_count FROM checks GROUP BY check_date, task
QUALIFY check_count = max(check_count) OVER (PARTITION BY check_date)
"""

PASSED_TWO_NOT_THIRD = f"""
WITH {PASSES_CTE}
SELECT peer FROM passes GROUP BY peer
HAVING list_has_all(list(task), ['K2_text_tools', 'K3_number_mill'])
   AND NOT list_contains(list(task), 'K5_tiny_heap')
"""

BIRTHDAY_OUTCOMES = f"""
WITH {_BIRTHDAY_CTE}
SELECT 100 * count(*) FILTER (succeeded) // nullif(count(*), 0) AS successful_percent,
       100 * count(*) FILTER (failed) // nullif(count(*), 0) AS failed_percent
FROM on_birthday
"""

BIRTHDAY_OUTCOMES_BY_PEER = f"""
WITH {_BIRTHDAY_CTE}, counts AS (
    SELECT count(DISTINCT peer) FILTER (succeeded) AS successful_peers,
           count(DISTINCT peer) FILTER (failed) AS failed_peers
    FROM on_birthday
)
SELECT *, 100 * successful_peers // (SELECT nullif(count(*), 0) FROM peers) AS successful_percent,
       100 * failed_peers // (SELECT nullif(count(*), 0) FROM peers) AS failed_percent
FROM counts
"""

PEER_TRANSCRIPT = f"""
WITH {OUTCOMES_CTE}
SELECT peer, task, count(DISTINCT o.id) AS attempts,
       count(DISTINCT o.id) FILTER (succeeded) AS successes,
       count(DISTINCT o.id) FILTER (failed) AS failures,
       min(check_date) AS first_attempt_date,
       min(check_date) FILTER (succeeded) AS first_success_date,
       max(xp_amount) FILTER (succeeded) AS best_xp
FROM outcomes o LEFT JOIN xp ON xp.check_id = o.id GROUP BY peer, task
"""

XP_AWARDS = """
SELECT c.peer, regexp_extract(c.task, '^[^_]*') AS task, x.xp_amount AS xp
FROM xp x JOIN checks c ON c.id = x.check_id
"""

XP_AWARDS_SUCCESSFUL = f"""
WITH {OUTCOMES_CTE} {XP_AWARDS} WHERE c.id IN (SELECT id FROM outcomes WHERE succeeded)
"""

XP_LEADERS = """
SELECT c.peer, sum(x.xp_amount)::BIGINT AS xp
FROM xp x JOIN checks c ON c.id = x.check_id GROUP BY c.peer
QUALIFY rank() OVER (ORDER BY sum(x.xp_amount) DESC) = 1
"""

LUCKY_DAYS = r"""
SELECT c.check_date AS lucky_day, count(*) AS good_awards
FROM xp x JOIN checks c ON c.id = x.check_id
JOIN tasks t ON c.task LIKE '%' || t.title || '%' ESCAPE '\'
WHERE c.id IN (SELECT check_id FROM p2p)
  AND t.max_xp > 0 AND 5 * x.xp_amount::BIGINT >= 4 * t.max_xp::BIGINT
GROUP BY ALL HAVING count(*) >= 3
"""

LUCKY_DAY_STREAKS = f"""
WITH {OUTCOMES_CTE}, judged AS (
    SELECT o.id, o.check_date,
           (SELECT min(time_s) FROM p2p WHERE check_id = o.id AND state = 'Start') AS started,
           succeeded AND NOT failed AND EXISTS (
               FROM xp x JOIN checks c ON c.id = x.check_id JOIN tasks t ON t.title = c.task
               WHERE c.id = o.id AND t.max_xp > 0 AND 5 * xp_amount::BIGINT >= 4 * t.max_xp::BIGINT
           ) AS good
    FROM outcomes o WHERE succeeded OR failed
), days AS (
    SELECT check_date, string_agg(if(good, 'g', '-'), '' ORDER BY started, id) AS tally
    FROM judged WHERE started IS NOT NULL GROUP BY ALL
)
SELECT check_date AS lucky_day, max(length(run)) AS longest_run
FROM (SELECT check_date, unnest(string_split(tally, '-')) AS run FROM days)
GROUP BY ALL HAVING longest_run >= 3
"""

PEER_STANDINGS = f"""
WITH {PASSES_CTE}, earned AS (
    SELECT nickname, coalesce(sum(xp_amount), 0)::BIGINT AS total_xp
    FROM peers LEFT JOIN checks c ON c.peer = nickname LEFT JOIN xp ON xp.check_id = c.id
    GROUP BY ALL
)
SELECT nickname AS peer, total_xp, rank() OVER (ORDER BY total_xp DESC) AS xp_rank,
       (SELECT count(*) FROM passes WHERE passes.peer = nickname) AS tasks_passed,
       (SELECT count(DISTINCT check_id) FROM p2p
        WHERE checking_peer = nickname AND state = 'Start') AS reviews_given,
       {POINTS_CHANGE_OF_NICKNAME} AS points_change,
       (SELECT count(DISTINCT visit_date) FROM time_tracking t
        WHERE t.peer = nickname AND state = 1) AS campus_days
FROM earned
"""

ACTIVITY_ROLLUP = f"""
WITH {OUTCOMES_CTE}, facts AS (
    SELECT date_trunc('month', check_date)::DATE AS month_start,
           coalesce({BLOCK_OF_TASK}, 'other') AS block, peer, succeeded,
           (SELECT sum(xp_amount) FROM xp WHERE check_id = o.id) AS awarded
    FROM outcomes o
)
SELECT month_start, block, count(*) AS check_count, count(DISTINCT peer) AS active_peers,
       count(*) FILTER (succeeded) AS succeeded_count, coalesce(sum(awarded), 0)::BIGINT AS total_xp
FROM facts GROUP BY CUBE (month_start, block)
"""

COHORT_RETENTION = """
WITH active(peer, month) AS (
    SELECT peer, date_trunc('month', check_date)::DATE FROM checks
    UNION SELECT peer, date_trunc('month', visit_date)::DATE FROM time_tracking WHERE state = 1
), members AS (SELECT peer, min(month) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS active_peers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (peer) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""
