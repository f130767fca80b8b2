WITH knocks AS (
    SELECT year(match_date)::INT AS season_year, batter AS player, match_id,
        sum(batter_runs) AS score, count(*) FILTER (batter_runs = 4) AS hits
    FROM deliveries JOIN cricket_matches USING (match_id)
    GROUP BY ALL
)
SELECT season_year, rank() OVER (PARTITION BY season_year ORDER BY sum(hits) DESC) AS pos, player,
    sum(hits)::BIGINT AS fours, count(*) AS matches_played, sum(score)::BIGINT AS runs,
    max(hits) AS most_in_match
FROM knocks
GROUP BY season_year, player
HAVING sum(hits) > 0
QUALIFY pos <= 20
