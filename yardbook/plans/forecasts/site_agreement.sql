WITH coverage AS (SELECT season, site, count(*) AS weeks FROM latest_forecasts GROUP BY ALL)
SELECT a.season, a.site AS site_a, b.site AS site_b,
    count(*) AS common_count,
    max(ca.weeks) - count(*) AS only_a,
    max(cb.weeks) - count(*) AS only_b,
    avg(abs(a.fpt - b.fpt)) AS mean_abs_gap,
    if(count(DISTINCT a.fpt) > 1 AND count(DISTINCT b.fpt) > 1, corr(a.fpt, b.fpt), NULL)
        AS correlation
FROM latest_forecasts a
JOIN latest_forecasts b USING (league_id, season, week_no, name_key, club)
JOIN coverage ca ON ca.season = a.season AND ca.site = a.site
JOIN coverage cb ON cb.season = b.season AND cb.site = b.site
WHERE a.site < b.site
GROUP BY ALL
