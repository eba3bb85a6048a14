-- Per-segment feature means per id-digit cluster and for the segment.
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
FROM snap),
k AS (SELECT *, CAST(CAST(right(customer_id, 1) AS INTEGER) % 4 AS VARCHAR) AS cl FROM lf)
SELECT segment, 'tenure_years' AS feature, cl AS cluster, CAST(avg(tenure_years) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'gross_orders' AS feature, cl AS cluster, CAST(avg(gross_orders) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'order_value' AS feature, cl AS cluster, CAST(avg(order_value) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'basket_size' AS feature, cl AS cluster, CAST(avg(basket_size) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'return_share %' AS feature, cl AS cluster, CAST(avg(return_share) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_0 %' AS feature, cl AS cluster, CAST(avg(share_0) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_1 %' AS feature, cl AS cluster, CAST(avg(share_1) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_2 %' AS feature, cl AS cluster, CAST(avg(share_2) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_3 %' AS feature, cl AS cluster, CAST(avg(share_3) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_4 %' AS feature, cl AS cluster, CAST(avg(share_4) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_8 %' AS feature, cl AS cluster, CAST(avg(share_8) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_9 %' AS feature, cl AS cluster, CAST(avg(share_9) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_10 %' AS feature, cl AS cluster, CAST(avg(share_10) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_11 %' AS feature, cl AS cluster, CAST(avg(share_11) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_12 %' AS feature, cl AS cluster, CAST(avg(share_12) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'share_13 %' AS feature, cl AS cluster, CAST(avg(share_13) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'online_orders' AS feature, cl AS cluster, CAST(avg(online_orders) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'offline_orders' AS feature, cl AS cluster, CAST(avg(offline_orders) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'sessions' AS feature, cl AS cluster, CAST(avg(sessions) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'store_visits' AS feature, cl AS cluster, CAST(avg(store_visits) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'eye_tests' AS feature, cl AS cluster, CAST(avg(eye_tests) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'eye_tests_12m' AS feature, cl AS cluster, CAST(avg(eye_tests_12m) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'online_orders_30d_flag' AS feature, cl AS cluster, CAST(avg(online_orders_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'offline_orders_30d_flag' AS feature, cl AS cluster, CAST(avg(offline_orders_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'sessions_30d_flag' AS feature, cl AS cluster, CAST(avg(sessions_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'store_visits_30d_flag' AS feature, cl AS cluster, CAST(avg(store_visits_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'eye_tests_30d_flag' AS feature, cl AS cluster, CAST(avg(eye_tests_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment, cl
  UNION ALL SELECT segment, 'tenure_years' AS feature, 'Population' AS cluster, CAST(avg(tenure_years) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'gross_orders' AS feature, 'Population' AS cluster, CAST(avg(gross_orders) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'order_value' AS feature, 'Population' AS cluster, CAST(avg(order_value) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'basket_size' AS feature, 'Population' AS cluster, CAST(avg(basket_size) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'return_share %' AS feature, 'Population' AS cluster, CAST(avg(return_share) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_0 %' AS feature, 'Population' AS cluster, CAST(avg(share_0) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_1 %' AS feature, 'Population' AS cluster, CAST(avg(share_1) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_2 %' AS feature, 'Population' AS cluster, CAST(avg(share_2) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_3 %' AS feature, 'Population' AS cluster, CAST(avg(share_3) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_4 %' AS feature, 'Population' AS cluster, CAST(avg(share_4) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_8 %' AS feature, 'Population' AS cluster, CAST(avg(share_8) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_9 %' AS feature, 'Population' AS cluster, CAST(avg(share_9) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_10 %' AS feature, 'Population' AS cluster, CAST(avg(share_10) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_11 %' AS feature, 'Population' AS cluster, CAST(avg(share_11) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_12 %' AS feature, 'Population' AS cluster, CAST(avg(share_12) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'share_13 %' AS feature, 'Population' AS cluster, CAST(avg(share_13) AS DOUBLE) * 100.0 AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'online_orders' AS feature, 'Population' AS cluster, CAST(avg(online_orders) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'offline_orders' AS feature, 'Population' AS cluster, CAST(avg(offline_orders) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'sessions' AS feature, 'Population' AS cluster, CAST(avg(sessions) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'store_visits' AS feature, 'Population' AS cluster, CAST(avg(store_visits) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'eye_tests' AS feature, 'Population' AS cluster, CAST(avg(eye_tests) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'eye_tests_12m' AS feature, 'Population' AS cluster, CAST(avg(eye_tests_12m) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'online_orders_30d_flag' AS feature, 'Population' AS cluster, CAST(avg(online_orders_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'offline_orders_30d_flag' AS feature, 'Population' AS cluster, CAST(avg(offline_orders_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'sessions_30d_flag' AS feature, 'Population' AS cluster, CAST(avg(sessions_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'store_visits_30d_flag' AS feature, 'Population' AS cluster, CAST(avg(store_visits_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment
  UNION ALL SELECT segment, 'eye_tests_30d_flag' AS feature, 'Population' AS cluster, CAST(avg(eye_tests_30d_flag) AS DOUBLE) AS mean_value FROM k GROUP BY segment
