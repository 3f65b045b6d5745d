-- uses: timed_candidates
SELECT workorder_id, workcenter_id, minutes FROM timed_candidates
