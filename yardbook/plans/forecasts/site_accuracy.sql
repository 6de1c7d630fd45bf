SELECT site, season, pos,
    count(*) AS forecast_count, avg(fpt) AS mean_fpt, avg(points) AS mean_points,
    avg(abs(fpt - points)) AS mae, sqrt(avg((fpt - points) ** 2)) AS rmse
FROM (
    SELECT site, season, fpt, points,
        unnest([if(o.pos IN ('QB', 'RB', 'WR', 'TE'), o.pos, 'OTHER'), 'ALL']) AS pos
    FROM pregame JOIN outcomes o USING (league_id, season, week_no, name_key, club)
)
GROUP BY ALL
