-- uses: apply_demand_edits
SELECT batch_id, line_no, problem FROM apply_demand_edits WHERE problem IS NOT NULL
