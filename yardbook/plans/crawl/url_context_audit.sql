WITH asked AS (
    SELECT *, string_split(url[strpos(url, '?') + 1:], '&') AS pairs,
        unnest(['season', 'week', 'seasontype', 'pos', 'position']) AS param,
        unnest([season::VARCHAR, week_no::VARCHAR, if(playoffs, '3', '1'), pos_code, pos_code])
            AS context_value
    FROM stored_pages WHERE contains(url, '?')
)
SELECT DISTINCT * FROM (
    SELECT page_id, site, url, param,
        [pair FOR pair IN pairs IF starts_with(pair, param || '=')][1][length(param) + 2:]
            AS url_value,
        context_value
    FROM asked
)
WHERE url_value IS NOT NULL AND url_value IS DISTINCT FROM context_value
