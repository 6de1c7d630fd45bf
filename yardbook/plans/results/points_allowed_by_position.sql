WITH paired AS (
    SELECT league_id, season, week_no, game_id, club FROM final_defenses
    QUALIFY count(*) OVER (PARTITION BY league_id, season, week_no, game_id) = 2
), faced AS (
    SELECT d.*, o.club AS opponent, unnest(['QB', 'RB', 'WR', 'TE']) AS pos
    FROM paired d JOIN paired o USING (league_id, season, week_no, game_id)
    WHERE d.club <> o.club
)
SELECT league_id, season, club, pos,
    count(DISTINCT (week_no, game_id)) AS games,
    count(hundredths) AS player_rows,
    coalesce(sum(hundredths), 0) / 100 AS points_allowed,
    points_allowed / games AS points_per_game
FROM faced LEFT JOIN (
    SELECT league_id, season, week_no, game_id, club AS opponent, pos, hundredths FROM final_players
) USING (league_id, season, week_no, game_id, opponent, pos)
GROUP BY league_id, season, club, pos
