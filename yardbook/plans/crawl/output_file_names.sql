SELECT *, count(*) OVER (PARTITION BY league_id, file_name) > 1 AS clashes
FROM (
    SELECT DISTINCT site, league_id, season, week_no, playoffs,
        week_no + CASE WHEN NOT playoffs THEN 0 WHEN season <= 2020 THEN 17 ELSE 18 END AS saved_week,
        if(playoffs, 3, 1) AS season_type,
        CASE site
            WHEN 'single' THEN printf('projections_%d_%d_single.csv', season, saved_week)
            WHEN 'box' THEN printf('historical_%d_%d_box.csv', season, saved_week)
            WHEN 'grid' THEN printf('projections/projections_%d_%d_grid.csv', season, saved_week)
            ELSE printf('projections/projections_%d_%02d_%s.csv', season, saved_week, site)
        END AS file_name
    FROM scrape_runs WHERE site IN ('single', 'bypos', 'paged', 'grid', 'box')
)
