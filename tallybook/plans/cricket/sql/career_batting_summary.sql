WITH knocks AS (
    SELECT batter AS player, year(match_date)::INT AS season_year, match_id,
        sum(batter_runs) AS score, count(*) FILTER (player_out = batter) AS outs
    FROM deliveries JOIN cricket_matches USING (match_id)
    GROUP BY ALL
), seasons AS (
    SELECT player, season_year, count(*) AS innings, sum(score)::BIGINT AS runs,
        max(score)::BIGINT AS best, count(*) FILTER (score >= 100) AS hundreds, sum(outs) AS outs
    FROM knocks GROUP BY ALL
)
SELECT player, season_year, innings, runs,
    (sum(innings) OVER career)::BIGINT AS career_innings,
    (sum(runs) OVER career)::BIGINT AS career_runs,
    max(best) OVER career AS career_high_score,
    (sum(hundreds) OVER career)::BIGINT AS career_hundreds,
    sum(runs) OVER career / nullif(sum(outs) OVER career, 0) AS career_average,
    runs - lag(runs) OVER career AS runs_change
FROM seasons
WINDOW career AS (PARTITION BY player ORDER BY season_year)
