-- Definitions that the statements of several jobs share.
WITH identified_forecasts AS (
    SELECT f.*, t.club,
        nullif(regexp_replace(lower(player_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name_key
    FROM forecast_rows f LEFT JOIN team_codes t USING (team)
), usable_forecasts AS (
    SELECT * FROM identified_forecasts
    WHERE fpt IS NOT NULL AND name_key IS NOT NULL AND club IS NOT NULL
), observations AS (
    SELECT * FROM usable_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY site, league_id, season, week_no, name_key, club, scraped_at
        ORDER BY row_id DESC) = 1
), latest_forecasts AS (
    SELECT * FROM usable_forecasts
    QUALIFY row_number() OVER (
        PARTITION BY site, league_id, season, week_no, name_key, club
        ORDER BY scraped_at DESC, row_id DESC) = 1
), majority_positions AS (
    SELECT league_id, season, week_no, name_key, club, pos
    FROM latest_forecasts WHERE pos IS NOT NULL
    GROUP BY league_id, season, week_no, name_key, club, pos
    QUALIFY row_number() OVER (
        PARTITION BY league_id, season, week_no, name_key, club ORDER BY count(*) DESC, pos) = 1
), pregame AS (
    SELECT * FROM usable_forecasts JOIN (
        SELECT league_id, season, week_no, min(scraped_at) AS results_at FROM box_rows GROUP BY ALL
    ) USING (league_id, season, week_no)
    WHERE scraped_at < results_at
    QUALIFY row_number() OVER (
        PARTITION BY site, league_id, season, week_no, name_key, club
        ORDER BY scraped_at DESC, row_id DESC) = 1
), scored_rows AS (
    SELECT b.*, t.club,
        nullif(regexp_replace(lower(player_name), '[^\p{L}\p{Nd}]', '', 'g'), '') AS name_key,
        4 * coalesce(pass_yd, 0) + 400 * coalesce(pass_td, 0) - 200 * coalesce(pass_int, 0)
            + 10 * coalesce(rush_yd, 0) + 600 * coalesce(rush_td, 0) + 100 * coalesce(rec, 0)
            + 10 * coalesce(rec_yd, 0) + 600 * coalesce(rec_td, 0) AS hundredths
    FROM box_rows b LEFT JOIN team_codes t USING (team)
), final_players AS (
    SELECT *, hundredths / 100 AS points FROM scored_rows WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, season, week_no, game_id, player_id
        ORDER BY scraped_at DESC, row_id DESC) = 1
), final_defenses AS (
    SELECT * FROM scored_rows WHERE player_id IS NULL AND pos = 'DST' AND club IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, season, week_no, game_id, club
        ORDER BY scraped_at DESC, row_id DESC) = 1
), outcomes AS (
    SELECT * FROM final_players
    QUALIFY count(*) OVER (PARTITION BY league_id, season, week_no, name_key, club) = 1
), played_requests AS (
    SELECT * FROM scrape_runs WHERE playoffs OR week_no <> 18 OR season >= 2021
), needed_pages AS (
    SELECT DISTINCT site, league_id, season, week_no, playoffs,
        'https://' || site || '.example/' || CASE site
            WHEN 'single' THEN 'projections/'
            WHEN 'box' THEN format('years/{}/week_{}.htm', season, week_no)
            WHEN 'bypos' THEN format('projections?pos={}&week={}', pos_code, week_no)
            WHEN 'paged' THEN format('projections?offset=1&position={}&season={}&week={}',
                pos_code, season, week_no)
            ELSE format('projections?position={}&team={}&season={}&seasontype={}&week={}',
                pos_code, team_no, season, if(playoffs, 3, 1), week_no)
        END AS url,
        pos_code, team_no::INTEGER AS team_no
    FROM (
        SELECT *, unnest(if(site = 'grid', range(coalesce(team_count, 32)), [NULL])) AS team_no
        FROM (
            SELECT *, unnest(CASE
                WHEN site IN ('single', 'box') THEN [NULL]
                WHEN site = 'bypos' THEN ['qb', 'flex', 'pk', 'td', 'flexidp']
                WHEN site = 'paged' THEN ['0', '7', '8']
                WHEN site = 'grid' THEN ['2', '3', '4', '5', '6', '7', '9', '10', '11']
            END) AS pos_code
            FROM played_requests
        )
    )
)
