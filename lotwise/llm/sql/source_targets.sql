-- Each document's size, and the target of its source when the excess over three epochs is reshared step by step.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (
        SELECT (sum(source_size) - sum(IF(weight * level > 3 * source_size, 3 * source_size, 0)))
            / sum(IF(weight * level > 3 * source_size, 0, weight))
        FROM sources
    )
    FROM levels WHERE step < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
