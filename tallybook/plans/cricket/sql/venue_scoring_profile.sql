WITH venues AS (
    SELECT venue,
        CASE WHEN over_no < 6 THEN 'opening' WHEN over_no < 15 THEN 'middle' ELSE 'closing' END
            AS phase,
        count(DISTINCT match_id) AS match_count, count(*) AS ball_rows,
        sum(batter_runs::BIGINT + coalesce(extra_runs, 0))::BIGINT AS runs,
        count(*) FILTER (batter_runs IN (4, 6)) AS boundaries,
        count(*) FILTER (player_out <> 'NA') AS wickets
    FROM deliveries JOIN cricket_matches USING (match_id)
    WHERE innings IN (1, 2)
    GROUP BY ALL
)
SELECT *,
    runs / ball_rows / nullif(sum(runs) OVER everywhere / sum(ball_rows) OVER everywhere, 0)
        AS scoring_index
FROM venues
WINDOW everywhere AS (PARTITION BY phase)
