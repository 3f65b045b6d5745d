-- uses: timed_candidates
SELECT workorder_id, workcenter_id, (row_number() OVER (PARTITION BY workorder_id ORDER BY place))::INT AS candidate_no,
       (workcenter_id = own_id) IS TRUE AS is_own, if(is_own, coalesce(duration_expected, 0), minutes) AS minutes
FROM timed_candidates
