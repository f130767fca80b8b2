WITH positions AS (
    SELECT match_id, innings, over_no, ball_no, count(*) AS versions
    FROM (SELECT DISTINCT * FROM deliveries) GROUP BY ALL
), per_innings AS (
    SELECT match_id, innings, sum(versions) AS versions,
        count(*) FILTER (versions > 1) AS conflicts,
        greatest(max(over_no)::BIGINT + 1, 0) - count(DISTINCT over_no) FILTER (over_no >= 0)
            AS missing
    FROM positions GROUP BY ALL
), faults AS (
    SELECT match_id, sum(versions) AS versions, sum(conflicts) AS conflicts, sum(missing) AS missing
    FROM per_innings GROUP BY ALL
), fed AS (
    SELECT match_id, count(team1) > 0 AS listed, count(batter) AS ball_rows,
        count(*) FILTER (batting_team NOT IN (team1, team2)) AS strangers
    FROM deliveries FULL JOIN cricket_matches USING (match_id) GROUP BY ALL
)
SELECT match_id, listed, ball_rows, coalesce(ball_rows - versions, 0)::BIGINT AS repeated_rows,
    coalesce(conflicts, 0)::BIGINT AS conflicting_positions,
    CASE WHEN listed THEN strangers END AS foreign_team_rows,
    coalesce(missing, 0)::BIGINT AS missing_overs
FROM fed LEFT JOIN faults USING (match_id)
