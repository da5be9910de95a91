WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
),
terms AS (
    SELECT side, row_no, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
counted AS MATERIALIZED (SELECT side, row_no, id, term, count(*) AS tf FROM terms GROUP BY ALL),
postings AS (
    SELECT *, (sum(tf) OVER (PARTITION BY row_no))::BIGINT AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counted WHERE side = 'document'
),
corpus AS (SELECT count(DISTINCT row_no) AS n_documents, sum(tf)::BIGINT AS n_terms FROM postings),
scores AS (
    SELECT i.row_no, i.id AS item_id, d.id AS doc_id, sum(
        i.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * d.tf // (1000 * d.tf + 12 * (75 + 25 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM counted i JOIN postings d USING (term), corpus
    WHERE i.side = 'item'
    GROUP BY i.row_no, i.id, d.row_no, d.id
)
SELECT item_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
