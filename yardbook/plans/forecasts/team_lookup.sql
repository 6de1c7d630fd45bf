SELECT DISTINCT row_id, site, f.team, t.club, opp, o.club AS opp_club,
    CASE WHEN f.team IS NULL THEN 'missing' WHEN t.club IS NULL THEN 'unknown' ELSE 'ok' END
        AS status
FROM forecast_rows f
LEFT JOIN team_codes t ON t.team = f.team
LEFT JOIN team_codes o ON o.team = regexp_replace(opp, '^@', '')
