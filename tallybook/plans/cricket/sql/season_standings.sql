WITH totals AS (
    SELECT year(match_date)::INT AS season_year, match_id, innings, min(batting_team) AS team,
        sum(batter_runs::BIGINT + coalesce(extra_runs, 0)) AS total,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs', 'penalty')) AS balls
    FROM deliveries JOIN cricket_matches USING (match_id)
    WHERE innings IN (1, 2)
    GROUP BY ALL
), teams AS (
    SELECT us.season_year, us.team, count(*) AS played,
        count(*) FILTER (us.total > them.total) AS won,
        count(*) FILTER (us.total < them.total) AS lost,
        count(*) FILTER (us.total = them.total) AS tied,
        6 * sum(us.total) / nullif(sum(us.balls), 0)
            - 6 * sum(them.total) / nullif(sum(them.balls), 0) AS net_run_rate
    FROM totals AS us
    JOIN totals AS them ON us.match_id = them.match_id AND us.innings <> them.innings
    GROUP BY ALL
)
SELECT season_year, team,
    rank() OVER (PARTITION BY season_year ORDER BY 2 * won + tied DESC) AS pos,
    played, won, lost, tied, 2 * won + tied AS points, net_run_rate
FROM teams
