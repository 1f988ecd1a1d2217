-- SipHash-2-4 on 128-bit integers, one add-rotate-xor step per recursion: two for each word of the
-- message and four to finish. `m` is 2^64.
WITH RECURSIVE ids AS (
    SELECT
        coalesce(id, '') AS raw_id,
        count(*) AS reports,
        if(regexp_full_match(raw_id, '0*[0-9]{1,20}'), try_cast(right(raw_id, 20) AS UBIGINT), NULL)
            AS number
    FROM raw_trades
    GROUP BY 1
), messages AS (
    SELECT
        raw_id,
        hex(raw_id) || repeat('00', 7 - strlen(raw_id) % 8) || printf('%02X', strlen(raw_id) % 256)
            AS digits,
        [
            ('0x' || array_to_string(list_reverse(regexp_extract_all(word, '..')), ''))::UBIGINT
            FOR word IN regexp_extract_all(digits, '.{16}')
        ]::HUGEINT[] AS words
    FROM ids
    WHERE number IS NULL
), states (raw_id, words, step, v0, v1, v2, v3) AS (
    SELECT
        raw_id, words, 0,
        '0x736f6d6570736575'::UBIGINT::HUGEINT, '0x646f72616e646f6d'::UBIGINT::HUGEINT,
        '0x6c7967656e657261'::UBIGINT::HUGEINT, '0x7465646279746573'::UBIGINT::HUGEINT
    FROM messages
    UNION ALL
    SELECT
        raw_id, words, step + 1,
        xor(b0, if(step % 2 = 1, word, 0)),
        xor((a1 << 17) % m + (a1 >> 47), b2),
        (b2 << 32) % m + (b2 >> 32),
        xor((a3 << 21) % m + (a3 >> 43), b0)
    FROM (
        SELECT
            *,
            1::HUGEINT << 64 AS m,
            coalesce(words[step // 2 + 1], 0) AS word,
            xor(v3, if(step % 2 = 0, word, 0)) AS x3,
            (v0 + v1) % m AS a0,
            xor((v1 << 13) % m + (v1 >> 51), a0) AS a1,
            (xor(v2, if(step = 2 * len(words), 255, 0)) + x3) % m AS a2,
            xor((x3 << 16) % m + (x3 >> 48), a2) AS a3,
            ((a0 << 32) + (a0 >> 32) + a3) % m AS b0,
            (a2 + a1) % m AS b2
        FROM states
        WHERE step < 2 * len(words) + 4
    )
), hashes AS (
    SELECT raw_id, xor(xor(v0, v1), xor(v2, v3)) AS hash FROM states WHERE step = 2 * len(words) + 4
)
SELECT raw_id, coalesce(number, hash)::VARCHAR AS id, number IS NULL AS hashed, reports
FROM ids LEFT JOIN hashes USING (raw_id)
