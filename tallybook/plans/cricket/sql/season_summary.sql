WITH balls AS (
    SELECT *, year(match_date)::INT AS season_year
    FROM deliveries JOIN cricket_matches USING (match_id)
), roles AS (
    SELECT season_year, batter AS player, sum(batter_runs) AS made,
        count(*) FILTER (batter_runs = 4) AS fours, count(*) FILTER (batter_runs = 6) AS sixes,
        0 AS taken
    FROM balls GROUP BY season_year, batter, match_id
    UNION ALL
    SELECT season_year, bowler, 0, 0, 0, bowler_wicket::INT FROM balls
), people AS (
    SELECT season_year, player, sum(made) AS total, sum(fours) AS fours, sum(sixes) AS sixes,
        sum(taken) AS taken, count(*) FILTER (made >= 100) AS hundreds
    FROM roles GROUP BY ALL
)
SELECT season_year, count(*) AS players, sum(total)::BIGINT AS runs, sum(fours)::BIGINT AS fours,
    sum(sixes)::BIGINT AS sixes, sum(taken)::BIGINT AS wickets, sum(hundreds)::BIGINT AS hundreds,
    first(player ORDER BY total DESC, player) FILTER (total > 0) AS top_batter,
    max(total)::BIGINT AS top_runs,
    first(player ORDER BY taken DESC, player) FILTER (taken > 0) AS top_bowler,
    max(taken)::BIGINT AS top_wickets
FROM people
GROUP BY season_year
