WITH fetches AS (
    SELECT *, html IS NOT NULL AND row_number() OVER newest_first = 1 AS is_current
    FROM (SELECT DISTINCT * FROM stored_pages)
    WINDOW newest_first AS (
        PARTITION BY site, league_id, season, week_no, playoffs, url, html IS NULL
        ORDER BY fetched_at DESC, page_id DESC)
)
SELECT site, league_id, season, week_no, playoffs,
    count(DISTINCT url) AS page_count,
    count(*) FILTER (is_current) AS current_pages,
    count(*) AS fetch_count,
    count(*) FILTER (html IS NULL) AS failed_fetches,
    coalesce(sum(strlen(html)) FILTER (is_current), 0)::BIGINT AS current_bytes,
    coalesce(sum(strlen(html)) FILTER (NOT is_current), 0)::BIGINT AS superseded_bytes
FROM fetches GROUP BY ALL
