"""SQL definitions of the queries on badge swipes."""

STAYED_ON_CAMPUS = """
SELECT peer FROM time_tracking WHERE visit_date = DATE '2024-10-18' AND state IN (1, 2)
GROUP BY peer HAVING max(state) = 1
"""

STAYED_UNTIL_LAST_EXIT = """
SELECT peer FROM time_tracking WHERE visit_date = DATE '2024-10-18' AND state IN (1, 2)
GROUP BY peer HAVING min(state) = 1 AND sum(state - 1) <= 1
"""

EARLY_ARRIVERS = """
SELECT peer, count(*) FILTER (state = 1 AND time_s < 9 * 3600) AS early_entries
FROM time_tracking GROUP BY peer HAVING early_entries >= 5
"""

FREQUENT_LEAVERS = """
SELECT peer, count(*) FILTER (state = 2 AND strftime(visit_date, '%Y-%m') = '2024-12') AS exits
FROM time_tracking GROUP BY peer HAVING exits >= 5
"""

FREQUENT_BREAK_TAKERS = """
SELECT peer, count(*) - count(DISTINCT visit_date) AS breaks FROM time_tracking
WHERE state = 2 AND visit_date BETWEEN DATE '2024-12-02' AND DATE '2024-12-31'
GROUP BY peer HAVING breaks > 1
"""

EARLY_ENTRY_SHARE = """
SELECT rpad(monthname(birthday), 9, ' ') AS month_name,
       (100 * count(*) FILTER (time_s < 43200) // count(*))::INTEGER AS early_percent
FROM time_tracking JOIN peers ON nickname = peer AND month(birthday) = month(visit_date)
WHERE state = 1 GROUP BY ALL HAVING min(time_s) < 43200
"""

EARLY_ENTRIES_BY_BIRTH_MONTH = """
SELECT monthname(birthday) AS month_name, count(*) AS entries,
       (100 * count(*) FILTER (time_s < 43200) // count(*))::INTEGER AS early_percent
FROM time_tracking JOIN peers ON nickname = peer WHERE state = 1 GROUP BY ALL
"""

ATTENDANCE_STREAKS = """
WITH days AS (SELECT DISTINCT peer, visit_date AS day FROM time_tracking WHERE state = 1),
starts AS (FROM days EXCEPT SELECT peer, day + 1 FROM days),
streaks AS (
    SELECT d.peer, s.day AS streak_start, count(*) AS days_long
    FROM days d ASOF JOIN starts s ON s.peer = d.peer AND d.day >= s.day GROUP BY ALL
)
SELECT peer, sum(days_long)::BIGINT AS campus_days, max(days_long) AS longest_streak,
       first(streak_start ORDER BY days_long DESC, streak_start) AS streak_start
FROM streaks GROUP BY peer
"""

CAMPUS_STAYS = """
WITH swipes AS (
    SELECT *, (visit_date - DATE '1970-01-01') * 86400 + time_s AS moment,
           row_number() OVER (PARTITION BY peer ORDER BY visit_date, time_s, id) AS nth
    FROM time_tracking WHERE state IN (1, 2)
)
SELECT a.id AS entry_id, b.id AS exit_id, a.peer, a.visit_date, a.time_s,
       (b.moment - a.moment)::INTEGER AS stay_seconds
FROM swipes a JOIN swipes b ON b.peer = a.peer AND b.nth = a.nth + 1
WHERE a.state = 1 AND b.state = 2 AND b.moment - a.moment < 86400
"""

CAMPUS_PEAK_OCCUPANCY = """
WITH spells AS (
    SELECT visit_date, state, time_s,
           lead(time_s, 1, 86400) OVER (PARTITION BY peer, visit_date ORDER BY time_s, id) AS until
    FROM time_tracking WHERE state IN (1, 2)
), crowds AS (
    SELECT m.visit_date, m.time_s, count(s.state) AS crowd
    FROM (SELECT DISTINCT visit_date, time_s FROM spells) m
    LEFT JOIN (FROM spells WHERE state = 1) s
      ON s.visit_date = m.visit_date AND s.time_s <= m.time_s AND m.time_s < s.until
    GROUP BY ALL
)
SELECT visit_date, max(crowd) AS peak_peers,
       first(time_s ORDER BY crowd DESC, time_s) FILTER (crowd > 0) AS peak_time_s
FROM crowds GROUP BY visit_date
"""

REVIEWS_OFF_CAMPUS = """
SELECT p.id AS p2p_id, p.check_id, c.peer, t.time_s AS last_exit_time_s
FROM p2p p JOIN checks c ON c.id = p.check_id
LEFT JOIN (FROM time_tracking WHERE state IN (1, 2)) t
  ON t.peer = c.peer AND t.visit_date = c.check_date AND t.time_s <= p.time_s
WHERE p.state = 'Start'
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY t.time_s DESC, t.id DESC) = 1
    AND t.state IS DISTINCT FROM 1
"""
