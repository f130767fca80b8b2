WITH running AS (
    SELECT *, count(*) OVER knock AS ball, sum(batter_runs) OVER knock AS total
    FROM (SELECT DISTINCT * FROM deliveries)
    WHERE coalesce(extra_type, '') NOT IN ('wides', 'penalty')
    WINDOW knock AS (
        PARTITION BY match_id, batter ORDER BY innings, over_no, ball_no, batter_runs
        ROWS UNBOUNDED PRECEDING
    )
)
SELECT match_id, batter, ball AS balls_to_century, innings, over_no, ball_no,
    (sum(batter_runs) OVER whole)::BIGINT AS runs
FROM running
WINDOW whole AS (PARTITION BY match_id, batter)
QUALIFY ball = min(ball) FILTER (total >= 100) OVER whole
