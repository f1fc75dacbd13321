WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT row_number() OVER () AS line, doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), postings AS (
    SELECT line, doc_id, length, term, count(*) AS times
    FROM (SELECT line, doc_id, len(terms) AS length, unnest(terms) AS term
          FROM texts WHERE line IS NOT NULL)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT line) AS n_docs, sum(times)::BIGINT AS n_terms FROM postings
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * times
        // (1000 * times + 8 * (10 + 90 * length * n_docs // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest(terms) AS term FROM texts WHERE line IS NULL)
    JOIN weights USING (term) JOIN postings USING (term), corpus
    GROUP BY item_id, line, doc_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
