"""Reference SQL for the queries on friendships, recommendations and reviews."""

RECOMMENDED_REVIEWERS = """
SELECT f.peer2 AS peer, r.recommended_peer, count(*) AS votes
FROM friends f JOIN recommendations r ON r.peer = f.peer1 AND r.recommended_peer != f.peer2
WHERE f.peer1 IN (SELECT nickname FROM peers)
GROUP BY f.peer2, r.recommended_peer
QUALIFY votes = max(votes) OVER (PARTITION BY f.peer2)
"""

RECOMMENDED_BY_MUTUAL_FRIENDS = """
WITH mutual(me, friend) AS (
    SELECT peer1, peer2 FROM friends UNION ALL SELECT peer2, peer1 FROM friends
)
SELECT me AS peer, recommended_peer, count(DISTINCT friend) AS friend_count
FROM mutual JOIN recommendations r ON r.peer = friend
WHERE me NOT IN (friend, recommended_peer)
GROUP BY me, recommended_peer
QUALIFY friend_count = max(friend_count) OVER (PARTITION BY me)
"""

REVIEWER_SCORECARD = """
WITH starts AS (
    SELECT check_id, checking_peer, min(time_s) AS started FROM p2p WHERE state = 'Start'
    GROUP BY ALL
), verdicts AS (
    SELECT DISTINCT ON (check_id, checking_peer) * FROM p2p
    WHERE state IN ('Success', 'Failure') ORDER BY id DESC
), reviews AS (
    SELECT *, check_id IN (SELECT check_id FROM verter v WHERE v.state = 'Failure') AS grader_failed
    FROM starts LEFT JOIN verdicts USING (check_id, checking_peer)
)
SELECT checking_peer, count(*) AS reviews, count(*) FILTER (state = 'Success') AS passed,
       count(*) FILTER (state = 'Failure') AS failed, count(*) - count(state) AS still_open,
       count(*) FILTER (state = 'Success' AND grader_failed) AS overturned,
       median(time_s - started) FILTER (time_s >= started) AS median_seconds,
       (SELECT count(DISTINCT peer) FROM recommendations
        WHERE recommended_peer = checking_peer AND peer != recommended_peer) AS recommenders
FROM reviews GROUP BY checking_peer
"""
