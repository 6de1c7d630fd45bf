WITH compared AS (
    SELECT *, club IS DISTINCT FROM lag(club) OVER career AS moved
    FROM final_players WHERE club IS NOT NULL
    WINDOW career AS (PARTITION BY league_id, player_id ORDER BY season, week_no, game_id)
), numbered AS (
    SELECT *, (sum(moved::INTEGER) OVER career)::INTEGER AS stint_no FROM compared
    WINDOW career AS (PARTITION BY league_id, player_id ORDER BY season, week_no, game_id)
)
SELECT league_id, player_id, stint_no, club,
    min(season) AS first_season, first(week_no ORDER BY season, week_no) AS first_week,
    max(season) AS last_season, last(week_no ORDER BY season, week_no) AS last_week,
    count(*) AS games
FROM numbered GROUP BY ALL
