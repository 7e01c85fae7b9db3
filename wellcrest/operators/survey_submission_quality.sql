WITH latest AS (
    SELECT response_id, arg_max(source_line, (submitted_at, source_line)) AS latest_line
    FROM survey_responses
    GROUP BY response_id
)
SELECT s.source_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - count(DISTINCT s.source_line) AS BIGINT) AS copy_rows,
       CAST(count(*) FILTER (WHERE coalesce(s.source_line <> l.latest_line, false)) AS BIGINT) AS superseded_rows
FROM survey_responses s
LEFT JOIN latest l ON l.response_id = s.response_id
GROUP BY s.source_file
