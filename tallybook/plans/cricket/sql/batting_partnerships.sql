WITH stands AS (
    SELECT match_id, innings, least(batter, non_striker) AS player_a,
        greatest(batter, non_striker) AS player_b, year(match_date)::INT AS season_year,
        sum(batter_runs::BIGINT + coalesce(extra_runs, 0))::BIGINT AS runs,
        sum(if(batter < non_striker, batter_runs, 0))::BIGINT AS runs_a,
        sum(if(batter > non_striker, batter_runs, 0))::BIGINT AS runs_b,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'penalty')) AS balls_faced
    FROM deliveries JOIN cricket_matches USING (match_id)
    WHERE non_striker <> batter
    GROUP BY ALL
)
SELECT match_id, innings, player_a, player_b, season_year,
    rank() OVER (PARTITION BY season_year ORDER BY runs DESC) AS pos,
    runs, runs_a, runs_b, balls_faced
FROM stands
