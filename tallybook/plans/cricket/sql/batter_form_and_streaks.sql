WITH knocks AS (
    SELECT batter, match_id,
        row_number() OVER (PARTITION BY batter ORDER BY match_date, match_id) AS knock_no,
        sum(batter_runs)::BIGINT AS runs,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'penalty')) AS balls
    FROM deliveries JOIN cricket_matches USING (match_id)
    GROUP BY batter, match_date, match_id
)
SELECT batter, match_id, knock_no, runs,
    (sum(runs) OVER recent)::BIGINT AS last5_runs,
    (sum(balls) OVER recent)::BIGINT AS last5_balls,
    100 * sum(runs) OVER recent / nullif(sum(balls) OVER recent, 0) AS last5_strike_rate,
    knock_no - max(if(runs < 50, knock_no, 0)) OVER career AS fifty_streak,
    coalesce(runs > max(runs) OVER earlier, true) AS personal_best
FROM knocks
WINDOW career AS (PARTITION BY batter ORDER BY knock_no),
    recent AS (PARTITION BY batter ORDER BY knock_no ROWS 4 PRECEDING),
    earlier AS (
        PARTITION BY batter ORDER BY knock_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
