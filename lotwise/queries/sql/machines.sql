-- Each work center's timing values. Those that are not positive are null, and so void every duration.
SELECT workcenter_id, company_id, coalesce(capacity, 0) AS stated_capacity,
       coalesce(time_start, 0) + coalesce(time_stop, 0) AS setup,
       CASE WHEN capacity > 0 THEN capacity END AS capacity,
       CASE WHEN time_efficiency > 0 THEN time_efficiency END AS efficiency
FROM workcenter
