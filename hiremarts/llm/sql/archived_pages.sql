-- Five hexadecimal digits of a digest are four letters in base 32.
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) % 32 + 1]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM captures
