SELECT site, league_id, season, week_no, playoffs, url, pos_code, team_no FROM needed_pages
