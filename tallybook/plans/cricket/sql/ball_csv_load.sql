WITH split AS (
    SELECT line_id, csv_text,
        regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),){13}') AS well_formed,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] AS f
    FROM ball_csv_lines
), typed AS (
    SELECT line_id,
        try_cast(f[1] AS BIGINT) AS match_id, try_cast(f[2] AS INT) AS innings,
        try_cast(f[3] AS INT) AS over_no, try_cast(f[4] AS INT) AS ball_no,
        f[5] AS batter, f[6] AS non_striker, f[7] AS bowler,
        try_cast(f[8] AS INT) AS batter_runs, try_cast(f[9] AS INT) AS extra_runs,
        f[10] AS extra_type, f[11] AS batting_team, f[12] AS player_out,
        lower(f[13]) = 'true' AS bowler_wicket
    FROM split
    WHERE well_formed AND lower(f[13]) IN ('true', 'false')
        AND (f[9] IS NULL OR try_cast(f[9] AS INT) IS NOT NULL)
        AND list_bool_and([regexp_full_match(n, '[+-]?[0-9]+') FOR n IN f[1:4] || f[8:9]])
), good AS (
    SELECT * FROM typed
    WHERE COLUMNS(* EXCLUDE (non_striker, extra_runs, extra_type, player_out)) IS NOT NULL
)
SELECT line_id,
    CASE
        WHEN coalesce(csv_text, '') = '' THEN 'blank'
        WHEN split_part(csv_text, ',', 1) IN ('match_id', '"match_id"') THEN 'header'
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN match_id IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS status,
    good.* EXCLUDE (line_id)
FROM split LEFT JOIN good USING (line_id)
