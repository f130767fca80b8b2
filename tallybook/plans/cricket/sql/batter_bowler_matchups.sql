WITH pairs AS (
    SELECT batter, bowler, count(DISTINCT match_id) AS matches_met,
        sum(batter_runs)::BIGINT AS runs,
        count(*) FILTER (faced) AS balls_faced,
        count(*) FILTER (faced AND batter_runs = 0) AS dot_balls,
        count(*) FILTER (batter_runs IN (4, 6)) AS boundaries,
        count(*) FILTER (bowler_wicket AND player_out = batter) AS dismissals
    FROM (SELECT *, coalesce(extra_type, '') NOT IN ('wides', 'penalty') AS faced FROM deliveries)
    GROUP BY ALL
)
SELECT *, 100 * runs / nullif(balls_faced, 0) AS strike_rate,
    100 * (sum(runs) OVER everyone - runs) / nullif(sum(balls_faced) OVER everyone - balls_faced, 0)
        AS strike_rate_elsewhere
FROM pairs
WINDOW everyone AS (PARTITION BY batter)
