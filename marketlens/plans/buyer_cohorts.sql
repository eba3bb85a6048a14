-- Buyers and non-buyers of each product category.
WITH snap AS (
  SELECT DISTINCT ON (customer_id) * FROM customer_snapshot
  WHERE ingested_at >= TIMESTAMP '2025-07-01 00:00:00' AND ingested_at < TIMESTAMP '2025-07-02 00:00:00'
    AND segment IS NOT NULL AND segment NOT IN ('Staff', 'Test')
  ORDER BY customer_id, ingested_at DESC
), lf AS (
SELECT customer_id, segment,
  CASE WHEN membership IN ('1 year', '2 year') THEN membership
       WHEN membership = 'Expired' AND membership_start IS NULL THEN 'Not Bought'
       WHEN membership = 'Expired' THEN membership ELSE 'More than 2 years' END AS membership,
  CASE WHEN frequency <= 3 THEN 'Up to 3' ELSE 'More than 3' END AS frequency_band,
  (DATE '2025-07-01' - acquisition_date) / 365.0 AS tenure_years,
  CAST(coalesce(gross_orders, 0) AS BIGINT) AS gross_orders, CAST(coalesce(item_count, 0) AS BIGINT) AS item_count,
  coalesce(order_value, 0.0) AS order_value, coalesce(basket_size, 0.0) AS basket_size,
  coalesce(return_share, 0.0) AS return_share,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_0, 0) AS DOUBLE) / item_count END AS share_0,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_1, 0) AS DOUBLE) / item_count END AS share_1,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_2, 0) AS DOUBLE) / item_count END AS share_2,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_3, 0) AS DOUBLE) / item_count END AS share_3,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_4, 0) AS DOUBLE) / item_count END AS share_4,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_5, 0) AS DOUBLE) / item_count END AS share_5,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_6, 0) AS DOUBLE) / item_count END AS share_6,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_7, 0) AS DOUBLE) / item_count END AS share_7,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_8, 0) AS DOUBLE) / item_count END AS share_8,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_9, 0) AS DOUBLE) / item_count END AS share_9,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_10, 0) AS DOUBLE) / item_count END AS share_10,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_11, 0) AS DOUBLE) / item_count END AS share_11,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_12, 0) AS DOUBLE) / item_count END AS share_12,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_13, 0) AS DOUBLE) / item_count END AS share_13,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_14, 0) AS DOUBLE) / item_count END AS share_14,
  CASE WHEN coalesce(item_count, 0) = 0 THEN 0.0 ELSE CAST(coalesce(category_15, 0) AS DOUBLE) / item_count END AS share_15,
  CAST(coalesce(online_orders, 0) AS BIGINT) AS online_orders,
  CAST(coalesce(offline_orders, 0) AS BIGINT) AS offline_orders,
  CAST(coalesce(sessions, 0) AS BIGINT) AS sessions,
  CAST(coalesce(store_visits, 0) AS BIGINT) AS store_visits,
  CAST(coalesce(eye_tests, 0) AS BIGINT) AS eye_tests,
  CAST(coalesce(eye_tests_12m, 0) AS BIGINT) AS eye_tests_12m,
  CAST(CASE WHEN online_orders_30d > 0 THEN 1 ELSE 0 END AS INTEGER) AS online_orders_30d_flag,
  CAST(CASE WHEN offline_orders_30d > 0 THEN 1 ELSE 0 END AS INTEGER) AS offline_orders_30d_flag,
  CAST(CASE WHEN sessions_30d > 0 THEN 1 ELSE 0 END AS INTEGER) AS sessions_30d_flag,
  CAST(CASE WHEN store_visits_30d > 0 THEN 1 ELSE 0 END AS INTEGER) AS store_visits_30d_flag,
  CAST(CASE WHEN eye_tests_30d > 0 THEN 1 ELSE 0 END AS INTEGER) AS eye_tests_30d_flag,
  coalesce(recency_bucket, 'Unknown') AS recency_bucket,
  coalesce(age_bucket, 'Unknown') AS age_bucket,
  coalesce(gender, 'Unknown') AS gender,
  coalesce(location, 'Unknown') AS location
FROM snap)
SELECT segment, 0 AS category, customer_id, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort FROM lf
UNION ALL SELECT segment, 1 AS category, customer_id, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort FROM lf
UNION ALL SELECT segment, 2 AS category, customer_id, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort FROM lf
UNION ALL SELECT segment, 3 AS category, customer_id, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort FROM lf
UNION ALL SELECT segment, 4 AS category, customer_id, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort FROM lf
UNION ALL SELECT segment, 5 AS category, customer_id, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort FROM lf
UNION ALL SELECT segment, 6 AS category, customer_id, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort FROM lf
UNION ALL SELECT segment, 7 AS category, customer_id, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort FROM lf
