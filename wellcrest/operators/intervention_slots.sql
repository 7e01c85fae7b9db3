-- uses: enriched
WITH ranked AS (
    SELECT m.company_id, m.company_size,
           row_number() OVER (ORDER BY m.high_burnout_risk_rate DESC, m.company_id) - 1 AS i,
           CASE WHEN raw IS NULL THEN NULL ELSE least(greatest(raw, 0.0), 1.6) END AS p
    FROM (
        SELECT *, 2.2 * high_burnout_risk_rate + overtime_avg / 18.0
               + coalesce(greatest(0.0, 5.0 - manager_support_avg), 0.0) / 6.0
               + coalesce(greatest(0.0, 7.0 - sleep_hours_avg), 0.0) / 5.0 AS raw
        FROM metrics
    ) m
),
counted AS (
    SELECT *, 1 + (CASE WHEN p > 0.78 THEN 1 ELSE 0 END) + (CASE WHEN p > 1.02 THEN 1 ELSE 0 END)
              + (CASE WHEN company_size IN ('Large', 'MNC') AND p > 0.66 THEN 1 ELSE 0 END) AS slots
    FROM ranked
)
SELECT company_id, CAST(n AS BIGINT) AS slot,
       printf('INT-%03d-%02d', i + 1, n + 1) AS intervention_id,
       (['Manager enablement', 'Meeting load reduction', 'Focus time program', 'Mental health support',
         'Overtime control', 'Recovery and sleep campaign', 'Workload triage',
         'Flexible schedule reset'])[((i + 3 * n) % 8) + 1] AS intervention_type
FROM counted, range(0, 4) t(n)
WHERE n < slots
