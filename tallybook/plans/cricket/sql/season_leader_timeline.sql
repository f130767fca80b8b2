WITH days AS (
    SELECT year(match_date)::INT AS season_year, match_date, batter, sum(batter_runs) AS runs
    FROM deliveries JOIN cricket_matches USING (match_id)
    GROUP BY ALL
), tallies AS (
    SELECT today.season_year, today.match_date, batter AS leader, sum(runs)::BIGINT AS leader_runs
    FROM (SELECT DISTINCT season_year, match_date FROM days) AS today
    JOIN days ON days.season_year = today.season_year AND days.match_date <= today.match_date
    GROUP BY ALL
), leaders AS (
    SELECT * FROM tallies
    QUALIFY row_number() OVER (PARTITION BY match_date ORDER BY leader_runs DESC, leader) = 1
)
SELECT *,
    leader IS DISTINCT FROM lag(leader) OVER (PARTITION BY season_year ORDER BY match_date)
        AS lead_changed
FROM leaders
