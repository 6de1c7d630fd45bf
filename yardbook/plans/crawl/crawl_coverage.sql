SELECT site, league_id, season, week_no, playoffs,
    count(*) AS expected_pages,
    count(*) FILTER (successes > 0) AS present_pages,
    count(*) FILTER (successes = 0) AS failed_pages,
    count(*) FILTER (successes IS NULL) AS missing_pages,
    max(fetched_at) AS last_fetched_at
FROM needed_pages LEFT JOIN (
    SELECT site, league_id, season, week_no, playoffs, url,
        count(html) AS successes, max(fetched_at) AS fetched_at
    FROM stored_pages GROUP BY ALL
) USING (site, league_id, season, week_no, playoffs, url)
GROUP BY ALL
