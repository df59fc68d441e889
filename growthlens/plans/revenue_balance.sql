-- Monthly revenue and its movements; every month is compared with the one before it.
WITH paid AS (
    SELECT o_custkey AS customer, CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
           sum(CAST(CASE WHEN o_totalprice IS NULL OR isnan(o_totalprice) THEN 0 ELSE o_totalprice END AS DECIMAL(28, 6))) AS revenue
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1, 2
),
firsts AS (SELECT customer, min(month) AS cohort_month FROM paid GROUP BY 1),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(DATE '1995-01-01', DATE '2001-08-01', INTERVAL 1 MONTH) g(m)),
pairs AS (
    SELECT m.month, f.cohort_month, now.revenue AS r1, before.revenue AS r0
    FROM months m CROSS JOIN firsts f
    LEFT JOIN paid now ON now.customer = f.customer AND now.month = m.month
    LEFT JOIN paid before ON before.customer = f.customer AND before.month = m.month - INTERVAL 1 MONTH
    WHERE now.revenue IS NOT NULL OR before.revenue IS NOT NULL
)
SELECT month AS month_start,
       CAST(coalesce(sum(r1), 0) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(r1) FILTER (WHERE month = cohort_month), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(least(r0, r1)) FILTER (WHERE r0 IS NOT NULL AND r1 IS NOT NULL), 0) AS DOUBLE) AS retained_revenue,
       CAST(coalesce(sum(r1 - r0) FILTER (WHERE r1 > r0), 0) AS DOUBLE) AS expansion_revenue,
       CAST(coalesce(sum(r1) FILTER (WHERE r0 IS NULL AND month > cohort_month), 0) AS DOUBLE) AS resurrected_revenue,
       CAST(coalesce(sum(r0 - r1) FILTER (WHERE r1 < r0), 0) AS DOUBLE) AS contraction_revenue,
       CAST(coalesce(sum(r0) FILTER (WHERE r1 IS NULL), 0) AS DOUBLE) AS churned_revenue
FROM months LEFT JOIN pairs USING (month) GROUP BY 1
