WITH cells AS (
    SELECT * FROM box_rows UNPIVOT INCLUDE NULLS (amount FOR stat IN (
        pass_att, pass_yd, pass_td, pass_int, rush_att, rush_yd, rush_td,
        rec_tgt, rec, rec_yd, rec_td))
)
SELECT league_id, season, week_no, game_id, player_id, stat,
    first(amount ORDER BY scraped_at, row_id) AS old_value,
    last(amount ORDER BY scraped_at, row_id) AS new_value,
    max(scraped_at) AS corrected_at
FROM cells WHERE player_id IS NOT NULL
GROUP BY ALL HAVING old_value IS DISTINCT FROM new_value
