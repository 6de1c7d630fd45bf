WITH features AS (
    SELECT doc_id, in_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (
        SELECT doc_id, text, false AS in_target FROM documents
        UNION ALL BY NAME SELECT text, true AS in_target FROM benchmark
    )
), buckets AS (
    -- CRC-32 bit by bit, each byte from its lowest bit; 3988292384 is the reflected polynomial.
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [
            get_bit(encode(word)::BIT, xor(n, 7)::INT)::BIGINT FOR n IN range(8 * strlen(word))
        ],
        lambda crc, digit: xor(crc >> 1, (xor(crc, digit) & 1) * 3988292384)
    )) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM features)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (wanted + 1) * (sum(found) OVER () + 10000) / ((found + 1) * (sum(wanted) OVER () + 10000))
    )) AS gain
    FROM (
        SELECT bucket, count_if(NOT in_target)::DOUBLE AS found, count_if(in_target)::DOUBLE AS wanted
        FROM features JOIN buckets USING (word) GROUP BY bucket
    )
), weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*))::BIGINT AS weight
    FROM features JOIN buckets USING (word) JOIN gains USING (bucket)
    WHERE NOT in_target GROUP BY doc_id
), scores AS (
    SELECT doc_id, coalesce(n_features, 0) AS n_features, coalesce(weight, 0) AS weight,
        coalesce(weight, 0) + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT::DOUBLE + 0.5) / 4294967296
        )))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
)
SELECT *, CASE
    WHEN n_features >= 20 AND row_number() OVER best <= count_if(n_features >= 20) OVER () // 10
    THEN row_number() OVER best
END AS rank
FROM scores WINDOW best AS (ORDER BY n_features < 20, score DESC, doc_id)
