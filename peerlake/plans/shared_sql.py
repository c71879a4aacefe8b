"""Parts shared by the SQL definitions that lie beside the queries.

Each definition states in plain DuckDB SQL what a query returns with its default parameters, with no
regard for scale. The tests compare the two.
"""

OUTCOMES_CTE = """outcomes AS (
    SELECT c.*,
           c.id IN (SELECT check_id FROM p2p WHERE state = 'Success')
               AND c.id NOT IN (SELECT check_id FROM verter
                                EXCEPT SELECT check_id FROM verter WHERE state = 'Success')
               AS succeeded,
           c.id IN (SELECT check_id FROM p2p WHERE state = 'Failure'
                    UNION SELECT check_id FROM verter WHERE state = 'Failure') AS failed
    FROM checks c
)"""

PASSES_CTE = f"""{OUTCOMES_CTE},
passes AS (SELECT peer, task, min(check_date) AS day FROM outcomes WHERE succeeded GROUP BY ALL)"""

BLOCK_OF_TASK = (
    "nullif(upper(regexp_extract(task, '(?s)^([A-Za-z]+)[0-9]+_.+$', 1)), '')"
)

POINTS_CHANGE_OF_NICKNAME = """(
    coalesce((SELECT sum(points_amount) FROM transferred_points WHERE checking_peer = nickname), 0)
    - coalesce((SELECT sum(points_amount) FROM transferred_points WHERE checked_peer = nickname), 0)
)::BIGINT"""
