-- Yes share of yes/no answers per customer, rounded half up to 4 places.
WITH a AS (
  SELECT s.order_id, unnest(s.csat, recursive := true) FROM service_cases s WHERE s.order_id IS NOT NULL AND s.csat IS NOT NULL
), ans AS (
  SELECT o.customer_id, a.answer, a.responded_at, lower(a.answer) AS low
  FROM a JOIN retail_orders o ON a.order_id = o.order_id
  WHERE o.customer_id IS NOT NULL AND lower(a.answer) IN ('yes', 'no')
)
SELECT customer_id, CAST(count(*) FILTER (WHERE low = 'yes') AS BIGINT) AS yes_answers,
       CAST(count(*) FILTER (WHERE low = 'no') AS BIGINT) AS no_answers,
       CAST(round(CAST(count(*) FILTER (WHERE low = 'yes') AS DECIMAL(38,10)) / count(*), 4) AS DOUBLE) AS avg_csat
FROM ans GROUP BY 1
