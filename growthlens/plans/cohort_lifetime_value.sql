-- Revenue of each monthly cohort by months since the first order, added up and per customer.
WITH paid AS (
    SELECT o_custkey AS customer, CAST(date_trunc('month', o_orderdate) AS DATE) AS month,
           sum(CAST(CASE WHEN o_totalprice IS NULL OR isnan(o_totalprice) THEN 0 ELSE o_totalprice END AS DECIMAL(28, 6))) AS revenue
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1, 2
),
firsts AS (SELECT customer, min(month) AS cohort_month FROM paid GROUP BY 1),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts
    WHERE cohort_month BETWEEN DATE '1995-01-01' AND DATE '2001-08-01' GROUP BY 1
),
cells AS (
    SELECT cohort_month, cohort_size, k AS month_offset
    FROM sizes, LATERAL (SELECT unnest(range(0, date_diff('month', cohort_month, DATE '2001-08-01') + 1)) AS k)
),
filled AS (
    SELECT c.cohort_month, c.month_offset, c.cohort_size, coalesce(sum(p.revenue), 0) AS revenue
    FROM cells c LEFT JOIN (SELECT * FROM paid JOIN firsts USING (customer)) p
      ON p.cohort_month = c.cohort_month AND date_diff('month', p.cohort_month, p.month) = c.month_offset
    GROUP BY 1, 2, 3
)
SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, cohort_size, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER so_far AS DOUBLE) AS cumulative_revenue,
       CAST(sum(revenue) OVER so_far AS DOUBLE) / cohort_size AS value_per_customer
FROM filled WINDOW so_far AS (PARTITION BY cohort_month ORDER BY month_offset)
