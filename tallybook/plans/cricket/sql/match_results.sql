WITH totals AS (
    SELECT match_id, innings, min(batting_team) AS team,
        sum(batter_runs::BIGINT + coalesce(extra_runs, 0))::BIGINT AS total
    FROM deliveries GROUP BY ALL
)
SELECT m.match_id, i1.team AS first_team, i1.total AS first_total,
    i2.team AS second_team, i2.total AS second_total,
    CASE
        WHEN i1.total IS NULL OR i2.total IS NULL THEN 'no_result'
        WHEN i1.total > i2.total THEN 'defended'
        WHEN i1.total < i2.total THEN 'chased'
        WHEN i3.total <> i4.total THEN 'decider'
        ELSE 'tie'
    END AS outcome,
    CASE outcome
        WHEN 'defended' THEN i1.team
        WHEN 'chased' THEN i2.team
        WHEN 'decider' THEN if(i3.total > i4.total, i3.team, i4.team)
    END AS winner
FROM cricket_matches AS m
LEFT JOIN totals AS i1 ON i1.match_id = m.match_id AND i1.innings = 1
LEFT JOIN totals AS i2 ON i2.match_id = m.match_id AND i2.innings = 2
LEFT JOIN totals AS i3 ON i3.match_id = m.match_id AND i3.innings = 3
LEFT JOIN totals AS i4 ON i4.match_id = m.match_id AND i4.innings = 4
