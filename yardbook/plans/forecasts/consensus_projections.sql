SELECT league_id, season, week_no, name_key, club, m.pos,
    count(*)::INTEGER AS site_count,
    avg(pass_yd) AS pass_yd, avg(pass_td) AS pass_td, avg(pass_int) AS pass_int,
    avg(rush_yd) AS rush_yd, avg(rush_td) AS rush_td,
    avg(rec) AS rec, avg(rec_yd) AS rec_yd, avg(rec_td) AS rec_td,
    avg(fpt) AS fpt_mean, median(fpt) AS fpt_median, min(fpt) AS fpt_min, max(fpt) AS fpt_max,
    max(fpt) FILTER (site = 'single') AS fpt_single, max(fpt) FILTER (site = 'bypos') AS fpt_bypos,
    max(fpt) FILTER (site = 'paged') AS fpt_paged, max(fpt) FILTER (site = 'grid') AS fpt_grid
FROM latest_forecasts
LEFT JOIN majority_positions m USING (league_id, season, week_no, name_key, club)
GROUP BY ALL
