SELECT site, league_id, season, name_key, club,
    count(DISTINCT f.week_no)::INTEGER AS forecast_weeks,
    count(DISTINCT p.player_id)::INTEGER AS candidate_count,
    CASE candidate_count WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END
        AS status,
    if(candidate_count = 1, min(p.player_id), NULL) AS player_id
FROM usable_forecasts f
LEFT JOIN (SELECT DISTINCT league_id, season, name_key, club, player_id FROM final_players) p
    USING (league_id, season, name_key, club)
GROUP BY site, league_id, season, name_key, club
