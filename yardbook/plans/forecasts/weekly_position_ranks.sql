SELECT league_id, season, week_no, pos, name_key, club,
    (rank() OVER (PARTITION BY league_id, season, week_no, pos ORDER BY fpt DESC))::INTEGER
        AS pos_rank,
    site_count, fpt
FROM majority_positions JOIN (
    SELECT league_id, season, week_no, name_key, club,
        count(*)::INTEGER AS site_count, round(avg(fpt), 4) AS fpt
    FROM latest_forecasts GROUP BY ALL
) USING (league_id, season, week_no, name_key, club)
WHERE pos IN ('QB', 'RB', 'WR', 'TE')
QUALIFY pos_rank <= 10
