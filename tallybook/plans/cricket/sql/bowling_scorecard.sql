WITH overs AS (
    SELECT match_id, bowler, match_date, innings, over_no,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs', 'penalty')) AS balls,
        count(DISTINCT ball_no)
            FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs', 'penalty')) AS bowled,
        sum(batter_runs) + coalesce(sum(extra_runs) FILTER (extra_type IN ('wides', 'noballs')), 0)
            AS cost,
        count(*) FILTER (bowler_wicket) AS taken
    FROM deliveries JOIN cricket_matches USING (match_id)
    GROUP BY ALL
)
SELECT match_id, bowler, sum(balls)::BIGINT AS legal_balls, sum(cost)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets, count(*) FILTER (bowled >= 6 AND cost = 0) AS maidens,
    6 * sum(cost) / nullif(sum(balls), 0) AS economy, match_date,
    year(match_date)::INT AS season_year
FROM overs
GROUP BY match_id, bowler, match_date
