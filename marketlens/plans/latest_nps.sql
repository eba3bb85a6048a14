-- Most recent order NPS per customer over regular orders without loyalty items.
WITH o AS (
  SELECT order_id, customer_id, created_at,
         list_filter(survey_answers, lambda a: a.score IS NOT NULL AND a.source = 'primary') AS p,
         list_filter(survey_answers, lambda a: a.score IS NOT NULL AND a.source = 'secondary') AS s
  FROM retail_orders
  WHERE CAST(created_at AS DATE) > DATE '2023-12-30' AND CAST(created_at AS DATE) <= DATE '2025-06-30'
    AND (cancel_type IS NULL OR cancel_type <> 'cancel')
), c AS (
  SELECT order_id, customer_id, created_at, CASE WHEN len(p) > 0 THEN p ELSE s END AS ch FROM o
), sc AS (
  SELECT order_id, customer_id, created_at, ch, list_max(list_transform(ch, lambda a: a.score)) AS nps_score
  FROM c WHERE len(ch) > 0
), n AS (
  SELECT order_id, customer_id, CAST(nps_score AS INTEGER) AS nps_score,
         list_max(list_transform(list_filter(ch, lambda a: a.score = nps_score), lambda a: a.responded_on)) AS response_date,
         CASE WHEN nps_score BETWEEN 0 AND 6 THEN 'Detractor' WHEN nps_score BETWEEN 7 AND 8 THEN 'Passive'
              WHEN nps_score BETWEEN 9 AND 10 THEN 'Promoter' END AS nps_class, created_at
  FROM sc
)
SELECT customer_id, nps_score AS recent_nps, response_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY response_date DESC NULLS LAST,
                                  created_at DESC, order_id DESC) AS rn
  FROM n
  WHERE customer_id IS NOT NULL
    AND order_id NOT IN (SELECT exchange_order_id FROM order_returns WHERE exchange_order_id IS NOT NULL)
    AND order_id NOT IN (SELECT order_id FROM order_items WHERE classification = 'loyalty_service'))
WHERE rn = 1
