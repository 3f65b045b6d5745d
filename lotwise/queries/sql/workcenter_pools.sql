WITH RECURSIVE mentions AS (
    SELECT workcenter_id AS a, unnest(alt_ids) AS b FROM workcenter
    UNION
    SELECT a, unnest(sewing_team_ids) FROM (SELECT sewing_team_ids, unnest(sewing_team_ids) AS a FROM product)
), links AS (
    SELECT unnest([a, b]) AS a, unnest([b, a]) AS b
    FROM mentions
    JOIN workcenter x ON x.workcenter_id = a
    JOIN workcenter y ON y.workcenter_id = b AND y.company_id = x.company_id
), reach AS (
    SELECT workcenter_id, workcenter_id AS other FROM workcenter
    UNION
    SELECT workcenter_id, b FROM reach JOIN links ON a = other
)
SELECT workcenter_id, min(other) AS pool_id, count(*) AS pool_size FROM reach GROUP BY workcenter_id
