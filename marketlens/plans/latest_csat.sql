-- Latest yes/no satisfaction answer per customer.
WITH a AS (
  SELECT s.order_id, unnest(s.csat, recursive := true) FROM service_cases s WHERE s.order_id IS NOT NULL AND s.csat IS NOT NULL
), ans AS (
  SELECT o.customer_id, a.answer, a.responded_at, lower(a.answer) AS low
  FROM a JOIN retail_orders o ON a.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL AND lower(a.answer) IN ('yes', 'no')
)
SELECT customer_id, answer AS latest_csat, responded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY responded_at DESC NULLS LAST, low, answer) AS rn FROM ans)
WHERE rn = 1
