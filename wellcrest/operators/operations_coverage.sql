WITH m AS (
    SELECT company_id, period_month, count(*) AS n_rows, count(DISTINCT reported_at) AS n_times,
           sum(CASE WHEN reported_at >= (CAST(period_month || '-01' AS TIMESTAMP) + INTERVAL 2 MONTH) AT TIME ZONE 'UTC'
                    THEN 1 ELSE 0 END) AS n_late
    FROM monthly_operations
    WHERE company_id IS NOT NULL
    GROUP BY company_id, period_month
)
SELECT company_id,
       CAST(count(*) FILTER (WHERE period_month BETWEEN '2025-07' AND '2026-06') AS BIGINT) AS months_reported,
       CAST(12 - count(*) FILTER (WHERE period_month BETWEEN '2025-07' AND '2026-06') AS BIGINT) AS months_missing,
       CAST(count(*) FILTER (WHERE n_times > 1) AS BIGINT) AS revised_months,
       CAST(sum(n_rows - n_times) AS BIGINT) AS repeated_rows,
       CAST(sum(n_late) AS BIGINT) AS late_reports
FROM m
GROUP BY company_id
