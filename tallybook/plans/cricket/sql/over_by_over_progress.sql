WITH overs AS (
    SELECT match_id, innings, over_no,
        sum(batter_runs::BIGINT + coalesce(extra_runs, 0))::BIGINT AS over_runs,
        count(*) FILTER (player_out <> 'NA') AS wickets,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs', 'penalty')) AS balls
    FROM deliveries GROUP BY ALL
), targets AS (
    SELECT match_id, 2 AS innings, sum(over_runs) + 1 AS target
    FROM overs WHERE overs.innings = 1 GROUP BY match_id
)
SELECT match_id, innings, over_no, over_runs,
    (sum(over_runs) OVER so_far)::BIGINT AS total_runs,
    (sum(wickets) OVER so_far)::BIGINT AS total_wickets,
    (sum(balls) OVER so_far)::BIGINT AS legal_balls,
    6 * sum(over_runs) OVER so_far / nullif(sum(balls) OVER so_far, 0) AS run_rate,
    (target - sum(over_runs) OVER so_far)::BIGINT AS runs_needed
FROM overs LEFT JOIN targets USING (match_id, innings)
WINDOW so_far AS (PARTITION BY match_id, innings ORDER BY over_no)
