-- uses: dated_steps
WITH stays AS (
    SELECT company_id, production_id, min(date_from) AS arrives, max(date_to) AS leaves
    FROM dated_steps
    JOIN production p USING (production_id)
    WHERE date_from < date_to AND p.state IS DISTINCT FROM 'cancel'
    GROUP BY company_id, production_id
), days AS (
    SELECT *, unnest(range(date_trunc('day', arrives), leaves, INTERVAL 1 DAY)) AS midnight FROM stays
), crowds AS (
    SELECT company_id, midnight, count(*) AS crowd
    FROM days a
    JOIN days b USING (company_id, midnight)
    WHERE b.arrives <= greatest(a.arrives, midnight) AND greatest(a.arrives, midnight) < b.leaves
    GROUP BY company_id, midnight, a.production_id
)
SELECT company_id, midnight::DATE AS day, count(*) AS productions, max(crowd) AS peak
FROM crowds
GROUP BY company_id, midnight
