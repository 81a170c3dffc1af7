-- Gate rows of a full refresh over lines that break a staging rule: it stops at gate one.
SELECT 1 AS gate, check_name, violation_count FROM check_staging_rules
