WITH targets AS (
    SELECT *, if(club IS NULL, NULL, coalesce(rec_tgt, 0)) AS own FROM final_players
), shared AS (
    SELECT *, sum(own) OVER (PARTITION BY league_id, season, week_no, game_id, club) AS team_targets
    FROM targets
)
SELECT league_id, season, week_no, game_id, player_id, points,
    (count(*) OVER recent)::INTEGER AS recent_games,
    avg(points) OVER recent AS recent_points,
    sum(own) OVER recent / nullif(sum(team_targets) OVER recent, 0) AS recent_target_share
FROM shared
WINDOW recent AS (
    PARTITION BY league_id, player_id ORDER BY season, week_no, game_id
    ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
