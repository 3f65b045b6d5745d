SELECT workcenter_id, company_id, name FROM workcenter WHERE name LIKE '%Sewing%'
