-- City and metro flag per customer from the latest in-window order with a known city.
WITH loc AS (
  SELECT customer_id, city, location_type FROM (
    SELECT o.customer_id, coalesce(s.city, p.city) AS city,
           CASE WHEN coalesce(s.metropolitan, p.metropolitan) = 'Yes' THEN 'Metro' ELSE 'Non-Metro' END AS location_type,
           row_number() OVER (PARTITION BY o.customer_id ORDER BY o.created_at DESC, o.order_id, p.store_id NULLS FIRST) AS rn
    FROM retail_orders o
    LEFT JOIN stores s ON o.store_id = s.store_id
    LEFT JOIN stores p ON o.postal_code = p.postal_code
    WHERE CAST(o.created_at AS DATE) > DATE '2023-12-30' AND CAST(o.created_at AS DATE) <= DATE '2025-06-30'
      AND o.customer_id IS NOT NULL AND coalesce(s.city, p.city) IS NOT NULL)
  WHERE rn = 1
)
SELECT * FROM loc
