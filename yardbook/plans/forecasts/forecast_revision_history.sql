WITH scrapes AS (
    SELECT *, row_number() OVER week AS scrape_no, lead(scraped_at) OVER week AS next_at
    FROM (SELECT DISTINCT site, league_id, season, week_no, scraped_at FROM forecast_rows)
    WINDOW week AS (PARTITION BY site, league_id, season, week_no ORDER BY scraped_at)
), islands AS (
    SELECT *, scrape_no - row_number() OVER (
        PARTITION BY site, league_id, season, week_no, name_key, club, fpt ORDER BY scraped_at)
        AS island
    FROM observations JOIN scrapes USING (site, league_id, season, week_no, scraped_at)
), versions AS (
    SELECT site, league_id, season, week_no, name_key, club, fpt, island,
        min(scraped_at) AS valid_from, last(next_at ORDER BY scraped_at) AS valid_to
    FROM islands GROUP BY ALL
)
SELECT site, league_id, season, week_no, name_key, club,
    (row_number() OVER history)::INTEGER AS version_no, fpt, valid_from, valid_to,
    CASE WHEN lead(valid_from) OVER history = valid_to THEN 'changed'
        WHEN valid_to IS NOT NULL THEN 'withdrawn' END AS ended_by
FROM versions
WINDOW history AS (PARTITION BY site, league_id, season, week_no, name_key, club ORDER BY valid_from)
