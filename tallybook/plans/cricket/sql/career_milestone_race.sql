WITH running AS (
    SELECT batter AS player, match_id, match_date,
        count(*) OVER career AS balls_taken, sum(batter_runs) OVER career AS total,
        dense_rank() OVER (PARTITION BY batter ORDER BY match_date, match_id) AS matches_taken
    FROM deliveries JOIN cricket_matches USING (match_id)
    WHERE coalesce(extra_type, '') NOT IN ('wides', 'penalty')
    WINDOW career AS (
        PARTITION BY batter ORDER BY match_date, match_id, innings, over_no, ball_no, batter_runs
        ROWS UNBOUNDED PRECEDING
    )
), reached AS (
    SELECT * FROM (SELECT *, unnest([250, 500, 1000, 2000, 5000]) AS milestone FROM running)
    WHERE total >= milestone
    QUALIFY balls_taken = min(balls_taken) OVER (PARTITION BY player, milestone)
)
SELECT player, milestone, rank() OVER (PARTITION BY milestone ORDER BY balls_taken) AS pos,
    balls_taken, matches_taken, match_id, match_date
FROM reached
