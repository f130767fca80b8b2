WITH balls AS (
    SELECT *, year(match_date)::INT AS season_year
    FROM (SELECT DISTINCT * FROM deliveries) JOIN cricket_matches USING (match_id)
), roles AS (
    SELECT season_year, batter AS player, batter_runs AS hit, false AS took FROM balls
    UNION ALL
    SELECT season_year, bowler, 0, bowler_wicket FROM balls
)
SELECT season_year, player, sum(hit)::BIGINT AS runs, count(*) FILTER (hit = 4) AS fours,
    count(*) FILTER (hit = 6) AS sixes, count(*) FILTER (took) AS wickets,
    rank() OVER (PARTITION BY season_year ORDER BY sum(hit) DESC) AS runs_pos
FROM roles
GROUP BY season_year, player
