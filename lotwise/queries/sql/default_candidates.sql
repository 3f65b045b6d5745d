WITH listed AS (
    SELECT workorder_id, unnest(ids) AS workcenter_id, generate_subscripts(ids, 1) AS place
    FROM (SELECT workorder_id, list_concat([workcenter_id], alt_ids) AS ids
          FROM workorder LEFT JOIN workcenter USING (workcenter_id))
)
SELECT workorder_id, (row_number() OVER (PARTITION BY workorder_id ORDER BY min(place)) - 1)::INT AS preference,
       workcenter_id
FROM listed
WHERE workcenter_id IS NOT NULL
GROUP BY workorder_id, workcenter_id
