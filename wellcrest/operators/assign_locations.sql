WITH n AS (
    SELECT company_size, 'ORG-' || replace(upper(company_size), '-', '') || '-'
           || printf('%03d', row_number() OVER (PARTITION BY company_size ORDER BY org_seq)) AS company_id
    FROM organizations
),
w AS (
    SELECT s.company_size, l.*,
           CASE s.company_size WHEN 'Startup' THEN weight_startup WHEN 'Mid-size' THEN weight_midsize
                               WHEN 'Large' THEN weight_large ELSE weight_mnc END AS wt
    FROM office_locations l CROSS JOIN (SELECT unnest(['Startup', 'Mid-size', 'Large', 'MNC']) AS company_size) s
),
iv AS (
    SELECT *, sum(wt) OVER (PARTITION BY company_size ORDER BY city ROWS UNBOUNDED PRECEDING) - wt AS lo,
           sum(wt) OVER (PARTITION BY company_size) AS total_w
    FROM w
)
SELECT n.company_id, iv.country, iv.city, iv.region, iv.latitude, iv.longitude, iv.timezone
FROM n JOIN iv ON iv.company_size = n.company_size
WHERE floor(CAST(('0x' || substr(md5('20260622:location:' || n.company_id), 1, 8)) AS BIGINT) * iv.total_w
            / 4294967296.0) >= iv.lo
  AND floor(CAST(('0x' || substr(md5('20260622:location:' || n.company_id), 1, 8)) AS BIGINT) * iv.total_w
            / 4294967296.0) < iv.lo + iv.wt
