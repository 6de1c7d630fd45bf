WITH once AS (
    SELECT row_id, site, league_id, season, week_no, scraped_at, name_key, club, fpt,
        count(*) AS copies
    FROM identified_forecasts GROUP BY ALL
), judged AS (
    SELECT *, name_key IS NOT NULL AND club IS NOT NULL AND fpt IS NOT NULL AS is_usable,
        count(fpt) OVER (PARTITION BY site, league_id, season, week_no, scraped_at, name_key, club)
            AS alike
    FROM once
)
SELECT site, season,
    sum(copies)::BIGINT AS input_rows,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (name_key IS NULL) AS no_name_rows,
    count(*) FILTER (club IS NULL) AS no_club_rows,
    count(*) FILTER (fpt IS NULL) AS no_fpt_rows,
    count(*) FILTER (is_usable) AS usable_rows,
    count(*) FILTER (is_usable AND alike > 1) AS clashing_rows
FROM judged GROUP BY ALL
