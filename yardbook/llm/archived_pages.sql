WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
), digests AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * n + 1, 5))::INT + 1]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM digests
