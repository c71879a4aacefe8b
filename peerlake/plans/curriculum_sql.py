"""SQL definitions of the queries on blocks and prerequisites."""

from peerlake.plans.shared_sql import BLOCK_OF_TASK, OUTCOMES_CTE, PASSES_CTE

_BLOCKS_CTE = f"""blocks AS (
    SELECT task, {BLOCK_OF_TASK} AS block FROM (SELECT title AS task FROM tasks)
)"""

_STARTERS_CTE = f"""one AS (SELECT DISTINCT peer FROM checks WHERE {BLOCK_OF_TASK} = 'NET'),
two AS (SELECT DISTINCT peer FROM checks WHERE {BLOCK_OF_TASK} = 'B'),
enrolled AS (SELECT nickname IN (FROM one) AS a, nickname IN (FROM two) AS b FROM peers)"""

BLOCK_FINISHERS = f"""
WITH {PASSES_CTE}, {_BLOCKS_CTE}
SELECT peer, day AS finish_date FROM passes
WHERE task = (SELECT max(task) FROM blocks WHERE block = 'K')
"""

WHOLE_BLOCK_FINISHERS = f"""
WITH {PASSES_CTE}, {_BLOCKS_CTE}
SELECT peer, max(day) AS finish_date FROM passes JOIN blocks USING (task) WHERE block = 'K'
GROUP BY peer
HAVING list(task ORDER BY task) = (SELECT list(task ORDER BY task) FROM blocks WHERE block = 'K')
"""

SQL_REPORT_CALLS = f"""
WITH {PASSES_CTE}, {_BLOCKS_CTE}, last_tasks AS (
    SELECT asked, max(task) AS task
    FROM unnest(['K', 'kx', 'NET', 'B', 'WEB', 'ZZ']) a(asked) JOIN blocks ON block = upper(asked)
    GROUP BY ALL
)
SELECT asked AS block, peer, day AS finish_date FROM last_tasks JOIN passes USING (task)
"""

BLOCK_PARTICIPATION = f"""
WITH {_STARTERS_CTE}
SELECT count(one.peer) AS started_block1, count(two.peer) AS started_block2,
       count(one.peer = two.peer) AS started_both,
       (SELECT count(*) FROM enrolled WHERE NOT a AND NOT b) AS started_neither
FROM one FULL JOIN two ON one.peer = two.peer
"""

BLOCK_PARTICIPATION_PERCENT = f"""
WITH {_STARTERS_CTE}
SELECT 100 * count(*) FILTER (a AND NOT b) // nullif(count(*), 0) AS only_block1_percent,
       100 * count(*) FILTER (b AND NOT a) // nullif(count(*), 0) AS only_block2_percent,
       100 * count(*) FILTER (a AND b) // nullif(count(*), 0) AS both_percent,
       100 * count(*) FILTER (NOT a AND NOT b) // nullif(count(*), 0) AS neither_percent
FROM enrolled
"""

BLOCK_PROGRESS = f"""
WITH {OUTCOMES_CTE}, {_BLOCKS_CTE}
SELECT peer, b.block, (SELECT count(*) FROM blocks WHERE block = b.block) AS tasks_in_block,
       count(DISTINCT task) AS tasks_tried, count(DISTINCT task) FILTER (succeeded) AS tasks_passed
FROM outcomes JOIN blocks b USING (task) WHERE b.block IS NOT NULL GROUP BY peer, b.block
"""

PREREQUISITE_DEPTH = """
WITH RECURSIVE climb(task, next_up, seen) AS (
    SELECT title, parent_task, [title] FROM tasks
    UNION ALL
    SELECT task, parent_task, list_append(seen, title) FROM climb JOIN tasks ON title = next_up
    WHERE NOT list_contains(seen, title)
)
SELECT task, (len(seen) - 1)::INTEGER AS prev_count FROM climb WHERE next_up IS NULL
"""

PATH_TO_TASK = f"""
WITH RECURSIVE {PASSES_CTE}, chain AS (
    SELECT *, [title] AS seen FROM tasks WHERE title = 'OPS3_hollow_harbor'
    UNION ALL
    SELECT t.*, list_append(seen, t.title) FROM chain c JOIN tasks t ON t.title = c.parent_task
    WHERE NOT list_contains(seen, t.title)
), steps AS (
    SELECT *, NOT EXISTS (FROM passes WHERE peer = nickname AND task = title) AS is_left
    FROM peers, chain
)
SELECT nickname AS peer, count(*) FILTER (is_left) AS tasks_left,
       sum(if(is_left, max_xp, 0))::BIGINT AS xp_left,
       arg_max(title, len(seen)) FILTER (is_left) AS next_task
FROM steps GROUP BY nickname
"""

UNLOCKED_TASKS = f"""
WITH {PASSES_CTE}, options AS (
    SELECT nickname, title, parent_task,
           (SELECT day FROM passes WHERE peer = nickname AND task = parent_task) AS unlocked_date,
           (SELECT count(*) FROM checks WHERE peer = nickname AND task = title) AS attempts
    FROM peers, tasks WHERE NOT EXISTS (FROM passes WHERE peer = nickname AND task = title)
)
SELECT nickname AS peer, title AS task, unlocked_date, attempts
FROM options WHERE parent_task IS NULL OR unlocked_date IS NOT NULL
"""

PREREQUISITE_SKIPS = f"""
WITH {PASSES_CTE}
SELECT c.id AS check_id, c.peer, c.task, parent_task,
       (SELECT day FROM passes WHERE peer = c.peer AND task = parent_task) AS parent_passed_date
FROM checks c JOIN tasks ON title = c.task
WHERE parent_task IS NOT NULL
  AND NOT EXISTS (FROM passes WHERE peer = c.peer AND task = parent_task AND day <= c.check_date)
"""

TASK_FUNNEL = f"""
WITH {OUTCOMES_CTE}, attempts AS (
    SELECT *, row_number() OVER (PARTITION BY peer, task ORDER BY check_date, id) AS nth
    FROM outcomes WHERE peer IN (SELECT nickname FROM peers)
), efforts AS (SELECT peer, task, min(nth) FILTER (succeeded) AS needed FROM attempts GROUP BY ALL)
SELECT title AS task,
       if(parent_task IS NULL, (SELECT count(*) FROM peers),
          (SELECT count(needed) FROM efforts e WHERE e.task = parent_task)) AS peers_eligible,
       (SELECT count(*) FROM efforts e WHERE e.task = title) AS peers_tried,
       (SELECT count(needed) FROM efforts e WHERE e.task = title) AS peers_passed,
       (SELECT avg(needed) FROM efforts e WHERE e.task = title) AS mean_attempts
FROM tasks
"""
