WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT kind, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), frequencies AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE kind = 'document' GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS n, count(*) OVER () AS all_documents, sum(sum(tf)) OVER () AS all_terms
    FROM frequencies GROUP BY doc_id
), holders AS (
    SELECT term, count(*) AS df FROM frequencies GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * all_documents) // all_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE kind = 'item')
    JOIN frequencies USING (term) JOIN holders USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
