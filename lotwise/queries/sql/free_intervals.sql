-- uses: shift_pieces
WITH free AS (
    SELECT *, epoch_us(piece_to) - sum(length) OVER (PARTITION BY workcenter_id ORDER BY piece_from) AS island
    FROM shift_pieces
    WHERE NOT is_booked
)
SELECT workcenter_id, min(piece_from) AS free_from, max(piece_to) AS free_to, sum(length) / 60e6 AS minutes
FROM free
GROUP BY workcenter_id, island
