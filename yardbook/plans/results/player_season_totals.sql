SELECT league_id, season, player_id,
    last(player_name ORDER BY week_no, row_id)
        FILTER (regexp_matches(player_name, '[^\t-\r\x{85}\p{Z}]')) AS player_name,
    count(*) AS games,
    sum(pass_att)::BIGINT AS pass_att,
    sum(pass_yd)::BIGINT AS pass_yd,
    sum(pass_td)::BIGINT AS pass_td,
    sum(pass_int)::BIGINT AS pass_int,
    sum(rush_att)::BIGINT AS rush_att,
    sum(rush_yd)::BIGINT AS rush_yd,
    sum(rush_td)::BIGINT AS rush_td,
    sum(rec_tgt)::BIGINT AS rec_tgt,
    sum(rec)::BIGINT AS rec,
    sum(rec_yd)::BIGINT AS rec_yd,
    sum(rec_td)::BIGINT AS rec_td,
    sum(hundredths) / 100 AS points,
    (rank() OVER (PARTITION BY league_id, season ORDER BY sum(hundredths) DESC))::INTEGER
        AS league_rank
FROM final_players GROUP BY league_id, season, player_id
