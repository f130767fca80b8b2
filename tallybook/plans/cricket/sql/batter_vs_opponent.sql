WITH per_match AS (
    SELECT batter, if(team1 <> batting_team, team1, team2) AS opponent, match_id,
        sum(batter_runs) AS score, count(*) FILTER (player_out = batter) AS outs,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'penalty')) AS balls
    FROM deliveries JOIN cricket_matches USING (match_id)
    GROUP BY ALL
)
SELECT batter, opponent, coalesce(team_code, opponent) AS against, count(*) AS matches_played,
    sum(score)::BIGINT AS runs, max(score)::BIGINT AS high_score,
    count(*) FILTER (score >= 100) AS hundreds, sum(outs)::BIGINT AS dismissals,
    sum(balls)::BIGINT AS balls_faced, 100 * sum(score) / nullif(sum(balls), 0) AS strike_rate
FROM per_match LEFT JOIN team_codes ON team_name = opponent
GROUP BY ALL
