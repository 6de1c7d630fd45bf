WITH paired AS (
    SELECT league_id, season, week_no, game_id, club FROM final_defenses
    QUALIFY count(*) OVER (PARTITION BY league_id, season, week_no, game_id) = 2
), played AS (
    SELECT d.*, o.club AS met FROM paired d JOIN paired o USING (league_id, season, week_no, game_id)
    WHERE d.club <> o.club
), claims AS (
    SELECT site, league_id, season, week_no, scraped_at, f.club, o.club AS opponent,
        bool_or(met = o.club) AS is_true
    FROM identified_forecasts f
    JOIN played USING (league_id, season, week_no, club)
    JOIN team_codes o ON o.team = regexp_replace(opp, '^@', '')
    GROUP BY ALL
)
SELECT site, league_id, season, week_no, scraped_at,
    count(*) AS matchups, count(*) FILTER (is_true) AS confirmed,
    avg(is_true::INTEGER) < 0.5 AS suspect
FROM claims GROUP BY ALL
