SELECT match_id, batter, match_date, season, year(match_date)::INT AS season_year,
    sum(batter_runs)::BIGINT AS runs,
    count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'penalty')) AS balls_faced,
    count(*) FILTER (batter_runs = 4) AS fours,
    count(*) FILTER (batter_runs = 6) AS sixes,
    count(*) FILTER (player_out = batter) AS dismissals
FROM deliveries JOIN cricket_matches USING (match_id)
GROUP BY ALL
