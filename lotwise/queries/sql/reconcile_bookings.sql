-- uses: shift_pieces
WITH measured AS (
    SELECT *, (SELECT count(*) FROM workorder w WHERE w.booking_id = b.booking_id) AS holders,
           (SELECT coalesce(sum(length), 0) / 60e6 FROM shift_pieces p
            WHERE p.workcenter_id = b.workcenter_id AND piece_from >= date_from AND piece_to <= date_to) AS work_minutes
    FROM (SELECT DISTINCT * FROM booking) b
), problems AS (
    SELECT booking_id, unnest([
               CASE WHEN time_type = 'other' AND holders = 0 THEN 'ORPHAN' END,
               CASE WHEN holders > 1 THEN 'SHARED' END,
               CASE WHEN w.state = 'cancel' OR p.state = 'cancel' THEN 'CANCELLED' END,
               CASE WHEN holders > 0 AND w.workcenter_id IS DISTINCT FROM b.workcenter_id THEN 'WRONG_CENTER' END,
               CASE WHEN p.company_id <> c.company_id THEN 'OTHER_PLANT' END,
               CASE WHEN holders > 0 AND round(abs(work_minutes - coalesce(duration_expected, 0)), 6) > 1
                    THEN 'WRONG_LENGTH' END
           ]) AS problem, b.workcenter_id, holders, work_minutes
    FROM measured b
    LEFT JOIN workorder w USING (booking_id)
    LEFT JOIN production p USING (production_id)
    LEFT JOIN workcenter c ON c.workcenter_id = b.workcenter_id
)
SELECT DISTINCT * FROM problems WHERE problem IS NOT NULL
