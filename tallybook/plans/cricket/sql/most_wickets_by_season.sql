WITH spells AS (
    SELECT year(match_date)::INT AS season_year, bowler, match_id,
        count(*) FILTER (bowler_wicket) AS taken,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs', 'penalty')) AS balls,
        sum(batter_runs) + coalesce(sum(extra_runs) FILTER (extra_type IN ('wides', 'noballs')), 0)
            AS cost
    FROM deliveries JOIN cricket_matches USING (match_id)
    GROUP BY ALL
)
SELECT season_year, rank() OVER (PARTITION BY season_year ORDER BY sum(taken) DESC) AS pos, bowler,
    sum(taken)::BIGINT AS wickets, count(*) AS matches_played, sum(balls)::BIGINT AS legal_balls,
    sum(cost)::BIGINT AS runs_conceded, 6 * sum(cost) / nullif(sum(balls), 0) AS economy,
    sum(cost) / nullif(sum(taken), 0) AS average, max(taken) AS best_wickets,
    first(cost ORDER BY taken DESC, cost)::BIGINT AS best_runs
FROM spells
GROUP BY season_year, bowler
