WITH players AS (
    SELECT *, struct_pack(
        league_id, season, week_no, game_id, scraped_at, player_name, player_id, team, pos) AS who
    FROM box_rows
), carriers AS (
    SELECT coalesce(p.who, r.who) AS who, p.pass_yd, coalesce(p.rush_yd, r.rush_yd) AS rush_yd,
        r.rush_td
    FROM (FROM players WHERE pass_att > 0) p FULL JOIN (FROM players WHERE rush_att > 0) r
        ON p.who IS NOT DISTINCT FROM r.who AND p.rush_yd IS NOT DISTINCT FROM r.rush_yd
)
SELECT unnest(coalesce(c.who, r.who)), c.pass_yd, c.rush_yd, c.rush_td, r.rec_yd
FROM carriers c FULL JOIN (FROM players WHERE rec_tgt > 0) r ON c.who IS NOT DISTINCT FROM r.who
