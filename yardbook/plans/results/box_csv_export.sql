WITH newest AS (
    SELECT DISTINCT * FROM box_rows
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY league_id, season, week_no)
), numbered AS (
    SELECT *, (row_number() OVER (
        PARTITION BY league_id, season, week_no
        ORDER BY pos NULLS LAST, player_name NULLS LAST, row_id))::INTEGER AS line_no
    FROM newest
)
SELECT league_id, season, week_no, line_no,
    regexp_replace(
        coalesce(COLUMNS(* EXCLUDE (row_id, league_id, season, week_no, scraped_at, line_no))::VARCHAR, ''),
        '^[\t-\r\x{85}\p{Z}]*$', '-') AS "\0"
FROM numbered
