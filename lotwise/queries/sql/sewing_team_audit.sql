SELECT product_id, workcenter_id, min(place)::INT AS position,
       CASE WHEN c.name IS NULL THEN 'UNKNOWN'
            WHEN c.name NOT LIKE '%Sewing%' THEN 'NOT_SEWING'
            WHEN c.company_id <> p.company_id THEN 'OTHER_COMPANY'
            ELSE 'OK' END AS status
FROM (SELECT *, unnest(sewing_team_ids) AS workcenter_id, generate_subscripts(sewing_team_ids, 1) AS place FROM product) p
LEFT JOIN workcenter c USING (workcenter_id)
WHERE workcenter_id IS NOT NULL
GROUP BY product_id, workcenter_id, status
