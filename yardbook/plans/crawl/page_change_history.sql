WITH compared AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER history AS changed
    FROM (SELECT DISTINCT * FROM stored_pages WHERE html IS NOT NULL)
    WINDOW history AS (PARTITION BY league_id, url ORDER BY fetched_at, page_id)
), numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER history)::INTEGER AS version_no FROM compared
    WINDOW history AS (PARTITION BY league_id, url ORDER BY fetched_at, page_id)
)
SELECT league_id, url, version_no,
    min(page_id) FILTER (changed) AS first_page_id,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY league_id, url ORDER BY version_no) AS valid_to,
    count(*) AS fetch_count
FROM numbered GROUP BY league_id, url, version_no
