SELECT site, league_id, season, week_no, name_key, club,
    f.row_id, f.scraped_at, results_at, fpt, player_id, points
FROM pregame f LEFT JOIN outcomes USING (league_id, season, week_no, name_key, club)
