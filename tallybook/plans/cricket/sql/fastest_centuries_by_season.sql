WITH running AS (
    SELECT *, count(*) OVER knock AS ball, sum(batter_runs) OVER knock AS total
    FROM deliveries
    WHERE coalesce(extra_type, '') NOT IN ('wides', 'penalty')
    WINDOW knock AS (
        PARTITION BY match_id, batter ORDER BY innings, over_no, ball_no, batter_runs
        ROWS UNBOUNDED PRECEDING
    )
), races AS (
    SELECT match_id, batter, min(ball) AS balls_to_century
    FROM running WHERE total >= 100 GROUP BY ALL
), knocks AS (
    SELECT match_id, batter, min(batting_team) AS team, sum(batter_runs)::BIGINT AS runs,
        count(*) FILTER (batter_runs = 4) AS fours, count(*) FILTER (batter_runs = 6) AS sixes
    FROM deliveries GROUP BY ALL
), centuries AS (
    SELECT *, year(match_date)::INT AS season_year, if(team1 <> team, team1, team2) AS opponent
    FROM races JOIN knocks USING (match_id, batter) JOIN cricket_matches USING (match_id)
)
SELECT season_year,
    row_number() OVER (PARTITION BY season_year ORDER BY balls_to_century, batter, match_id) AS pos,
    match_id, batter AS player, runs, balls_to_century, fours, sixes,
    coalesce(team_code, opponent) AS against, venue, strftime(match_date, '%d-%b-%y') AS match_date
FROM centuries LEFT JOIN team_codes ON team_name = opponent
