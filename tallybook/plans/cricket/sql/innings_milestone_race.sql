WITH running AS (
    SELECT *, count(*) OVER knock AS ball, sum(batter_runs) OVER knock AS total
    FROM deliveries
    WHERE coalesce(extra_type, '') NOT IN ('wides', 'penalty')
    WINDOW knock AS (
        PARTITION BY match_id, batter ORDER BY innings, over_no, ball_no, batter_runs
        ROWS UNBOUNDED PRECEDING
    )
), races AS (
    SELECT *, unnest([50, 100, 150]) AS milestone FROM running
)
SELECT match_id, batter, milestone, ball AS balls_taken, total::BIGINT AS runs_then,
    innings, over_no, ball_no
FROM races
WHERE total >= milestone
QUALIFY ball = min(ball) OVER (PARTITION BY match_id, batter, milestone)
