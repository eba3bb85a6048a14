-- Jensen-Shannon divergence of buyer and non-buyer densities and its share.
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
lv AS (SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'tenure_years' AS feature, CASE WHEN coalesce(tenure_years, 0.0) >= 0 THEN pow(coalesce(tenure_years, 0.0), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'gross_orders' AS feature, CASE WHEN CAST(gross_orders AS DOUBLE) >= 0 THEN pow(CAST(gross_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'order_value' AS feature, CASE WHEN CAST(order_value AS DOUBLE) >= 0 THEN pow(CAST(order_value AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'basket_size' AS feature, CASE WHEN CAST(basket_size AS DOUBLE) >= 0 THEN pow(CAST(basket_size AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'return_share' AS feature, CASE WHEN CAST(return_share AS DOUBLE) >= 0 THEN pow(CAST(return_share AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_1' AS feature, CASE WHEN CAST(share_1 AS DOUBLE) >= 0 THEN pow(CAST(share_1 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_2' AS feature, CASE WHEN CAST(share_2 AS DOUBLE) >= 0 THEN pow(CAST(share_2 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_3' AS feature, CASE WHEN CAST(share_3 AS DOUBLE) >= 0 THEN pow(CAST(share_3 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_4' AS feature, CASE WHEN CAST(share_4 AS DOUBLE) >= 0 THEN pow(CAST(share_4 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_5' AS feature, CASE WHEN CAST(share_5 AS DOUBLE) >= 0 THEN pow(CAST(share_5 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_8' AS feature, CASE WHEN CAST(share_8 AS DOUBLE) >= 0 THEN pow(CAST(share_8 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_9' AS feature, CASE WHEN CAST(share_9 AS DOUBLE) >= 0 THEN pow(CAST(share_9 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_10' AS feature, CASE WHEN CAST(share_10 AS DOUBLE) >= 0 THEN pow(CAST(share_10 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_11' AS feature, CASE WHEN CAST(share_11 AS DOUBLE) >= 0 THEN pow(CAST(share_11 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_12' AS feature, CASE WHEN CAST(share_12 AS DOUBLE) >= 0 THEN pow(CAST(share_12 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'online_orders' AS feature, CASE WHEN CAST(online_orders AS DOUBLE) >= 0 THEN pow(CAST(online_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'offline_orders' AS feature, CASE WHEN CAST(offline_orders AS DOUBLE) >= 0 THEN pow(CAST(offline_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'sessions' AS feature, CASE WHEN CAST(sessions AS DOUBLE) >= 0 THEN pow(CAST(sessions AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'store_visits' AS feature, CASE WHEN CAST(store_visits AS DOUBLE) >= 0 THEN pow(CAST(store_visits AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests' AS feature, CASE WHEN CAST(eye_tests AS DOUBLE) >= 0 THEN pow(CAST(eye_tests AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 0 AS category, CASE WHEN share_0 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests_12m' AS feature, CASE WHEN CAST(eye_tests_12m AS DOUBLE) >= 0 THEN pow(CAST(eye_tests_12m AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'tenure_years' AS feature, CASE WHEN coalesce(tenure_years, 0.0) >= 0 THEN pow(coalesce(tenure_years, 0.0), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'gross_orders' AS feature, CASE WHEN CAST(gross_orders AS DOUBLE) >= 0 THEN pow(CAST(gross_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'order_value' AS feature, CASE WHEN CAST(order_value AS DOUBLE) >= 0 THEN pow(CAST(order_value AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'basket_size' AS feature, CASE WHEN CAST(basket_size AS DOUBLE) >= 0 THEN pow(CAST(basket_size AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'return_share' AS feature, CASE WHEN CAST(return_share AS DOUBLE) >= 0 THEN pow(CAST(return_share AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_0' AS feature, CASE WHEN CAST(share_0 AS DOUBLE) >= 0 THEN pow(CAST(share_0 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_2' AS feature, CASE WHEN CAST(share_2 AS DOUBLE) >= 0 THEN pow(CAST(share_2 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_3' AS feature, CASE WHEN CAST(share_3 AS DOUBLE) >= 0 THEN pow(CAST(share_3 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_4' AS feature, CASE WHEN CAST(share_4 AS DOUBLE) >= 0 THEN pow(CAST(share_4 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_5' AS feature, CASE WHEN CAST(share_5 AS DOUBLE) >= 0 THEN pow(CAST(share_5 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_8' AS feature, CASE WHEN CAST(share_8 AS DOUBLE) >= 0 THEN pow(CAST(share_8 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_9' AS feature, CASE WHEN CAST(share_9 AS DOUBLE) >= 0 THEN pow(CAST(share_9 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_10' AS feature, CASE WHEN CAST(share_10 AS DOUBLE) >= 0 THEN pow(CAST(share_10 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_11' AS feature, CASE WHEN CAST(share_11 AS DOUBLE) >= 0 THEN pow(CAST(share_11 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_12' AS feature, CASE WHEN CAST(share_12 AS DOUBLE) >= 0 THEN pow(CAST(share_12 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'online_orders' AS feature, CASE WHEN CAST(online_orders AS DOUBLE) >= 0 THEN pow(CAST(online_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'offline_orders' AS feature, CASE WHEN CAST(offline_orders AS DOUBLE) >= 0 THEN pow(CAST(offline_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'sessions' AS feature, CASE WHEN CAST(sessions AS DOUBLE) >= 0 THEN pow(CAST(sessions AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'store_visits' AS feature, CASE WHEN CAST(store_visits AS DOUBLE) >= 0 THEN pow(CAST(store_visits AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests' AS feature, CASE WHEN CAST(eye_tests AS DOUBLE) >= 0 THEN pow(CAST(eye_tests AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 1 AS category, CASE WHEN share_1 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests_12m' AS feature, CASE WHEN CAST(eye_tests_12m AS DOUBLE) >= 0 THEN pow(CAST(eye_tests_12m AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'tenure_years' AS feature, CASE WHEN coalesce(tenure_years, 0.0) >= 0 THEN pow(coalesce(tenure_years, 0.0), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'gross_orders' AS feature, CASE WHEN CAST(gross_orders AS DOUBLE) >= 0 THEN pow(CAST(gross_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'order_value' AS feature, CASE WHEN CAST(order_value AS DOUBLE) >= 0 THEN pow(CAST(order_value AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'basket_size' AS feature, CASE WHEN CAST(basket_size AS DOUBLE) >= 0 THEN pow(CAST(basket_size AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'return_share' AS feature, CASE WHEN CAST(return_share AS DOUBLE) >= 0 THEN pow(CAST(return_share AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_0' AS feature, CASE WHEN CAST(share_0 AS DOUBLE) >= 0 THEN pow(CAST(share_0 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_1' AS feature, CASE WHEN CAST(share_1 AS DOUBLE) >= 0 THEN pow(CAST(share_1 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_3' AS feature, CASE WHEN CAST(share_3 AS DOUBLE) >= 0 THEN pow(CAST(share_3 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_4' AS feature, CASE WHEN CAST(share_4 AS DOUBLE) >= 0 THEN pow(CAST(share_4 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_5' AS feature, CASE WHEN CAST(share_5 AS DOUBLE) >= 0 THEN pow(CAST(share_5 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_8' AS feature, CASE WHEN CAST(share_8 AS DOUBLE) >= 0 THEN pow(CAST(share_8 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_9' AS feature, CASE WHEN CAST(share_9 AS DOUBLE) >= 0 THEN pow(CAST(share_9 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_10' AS feature, CASE WHEN CAST(share_10 AS DOUBLE) >= 0 THEN pow(CAST(share_10 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_11' AS feature, CASE WHEN CAST(share_11 AS DOUBLE) >= 0 THEN pow(CAST(share_11 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_12' AS feature, CASE WHEN CAST(share_12 AS DOUBLE) >= 0 THEN pow(CAST(share_12 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'online_orders' AS feature, CASE WHEN CAST(online_orders AS DOUBLE) >= 0 THEN pow(CAST(online_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'offline_orders' AS feature, CASE WHEN CAST(offline_orders AS DOUBLE) >= 0 THEN pow(CAST(offline_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'sessions' AS feature, CASE WHEN CAST(sessions AS DOUBLE) >= 0 THEN pow(CAST(sessions AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'store_visits' AS feature, CASE WHEN CAST(store_visits AS DOUBLE) >= 0 THEN pow(CAST(store_visits AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests' AS feature, CASE WHEN CAST(eye_tests AS DOUBLE) >= 0 THEN pow(CAST(eye_tests AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 2 AS category, CASE WHEN share_2 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests_12m' AS feature, CASE WHEN CAST(eye_tests_12m AS DOUBLE) >= 0 THEN pow(CAST(eye_tests_12m AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'tenure_years' AS feature, CASE WHEN coalesce(tenure_years, 0.0) >= 0 THEN pow(coalesce(tenure_years, 0.0), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'gross_orders' AS feature, CASE WHEN CAST(gross_orders AS DOUBLE) >= 0 THEN pow(CAST(gross_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'order_value' AS feature, CASE WHEN CAST(order_value AS DOUBLE) >= 0 THEN pow(CAST(order_value AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'basket_size' AS feature, CASE WHEN CAST(basket_size AS DOUBLE) >= 0 THEN pow(CAST(basket_size AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'return_share' AS feature, CASE WHEN CAST(return_share AS DOUBLE) >= 0 THEN pow(CAST(return_share AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_0' AS feature, CASE WHEN CAST(share_0 AS DOUBLE) >= 0 THEN pow(CAST(share_0 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_1' AS feature, CASE WHEN CAST(share_1 AS DOUBLE) >= 0 THEN pow(CAST(share_1 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_2' AS feature, CASE WHEN CAST(share_2 AS DOUBLE) >= 0 THEN pow(CAST(share_2 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_4' AS feature, CASE WHEN CAST(share_4 AS DOUBLE) >= 0 THEN pow(CAST(share_4 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_5' AS feature, CASE WHEN CAST(share_5 AS DOUBLE) >= 0 THEN pow(CAST(share_5 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_8' AS feature, CASE WHEN CAST(share_8 AS DOUBLE) >= 0 THEN pow(CAST(share_8 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_9' AS feature, CASE WHEN CAST(share_9 AS DOUBLE) >= 0 THEN pow(CAST(share_9 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_10' AS feature, CASE WHEN CAST(share_10 AS DOUBLE) >= 0 THEN pow(CAST(share_10 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_11' AS feature, CASE WHEN CAST(share_11 AS DOUBLE) >= 0 THEN pow(CAST(share_11 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_12' AS feature, CASE WHEN CAST(share_12 AS DOUBLE) >= 0 THEN pow(CAST(share_12 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'online_orders' AS feature, CASE WHEN CAST(online_orders AS DOUBLE) >= 0 THEN pow(CAST(online_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'offline_orders' AS feature, CASE WHEN CAST(offline_orders AS DOUBLE) >= 0 THEN pow(CAST(offline_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'sessions' AS feature, CASE WHEN CAST(sessions AS DOUBLE) >= 0 THEN pow(CAST(sessions AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'store_visits' AS feature, CASE WHEN CAST(store_visits AS DOUBLE) >= 0 THEN pow(CAST(store_visits AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests' AS feature, CASE WHEN CAST(eye_tests AS DOUBLE) >= 0 THEN pow(CAST(eye_tests AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 3 AS category, CASE WHEN share_3 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests_12m' AS feature, CASE WHEN CAST(eye_tests_12m AS DOUBLE) >= 0 THEN pow(CAST(eye_tests_12m AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'tenure_years' AS feature, CASE WHEN coalesce(tenure_years, 0.0) >= 0 THEN pow(coalesce(tenure_years, 0.0), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'gross_orders' AS feature, CASE WHEN CAST(gross_orders AS DOUBLE) >= 0 THEN pow(CAST(gross_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'order_value' AS feature, CASE WHEN CAST(order_value AS DOUBLE) >= 0 THEN pow(CAST(order_value AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'basket_size' AS feature, CASE WHEN CAST(basket_size AS DOUBLE) >= 0 THEN pow(CAST(basket_size AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'return_share' AS feature, CASE WHEN CAST(return_share AS DOUBLE) >= 0 THEN pow(CAST(return_share AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_0' AS feature, CASE WHEN CAST(share_0 AS DOUBLE) >= 0 THEN pow(CAST(share_0 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_1' AS feature, CASE WHEN CAST(share_1 AS DOUBLE) >= 0 THEN pow(CAST(share_1 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_2' AS feature, CASE WHEN CAST(share_2 AS DOUBLE) >= 0 THEN pow(CAST(share_2 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_3' AS feature, CASE WHEN CAST(share_3 AS DOUBLE) >= 0 THEN pow(CAST(share_3 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_5' AS feature, CASE WHEN CAST(share_5 AS DOUBLE) >= 0 THEN pow(CAST(share_5 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_8' AS feature, CASE WHEN CAST(share_8 AS DOUBLE) >= 0 THEN pow(CAST(share_8 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_9' AS feature, CASE WHEN CAST(share_9 AS DOUBLE) >= 0 THEN pow(CAST(share_9 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_10' AS feature, CASE WHEN CAST(share_10 AS DOUBLE) >= 0 THEN pow(CAST(share_10 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_11' AS feature, CASE WHEN CAST(share_11 AS DOUBLE) >= 0 THEN pow(CAST(share_11 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_12' AS feature, CASE WHEN CAST(share_12 AS DOUBLE) >= 0 THEN pow(CAST(share_12 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'online_orders' AS feature, CASE WHEN CAST(online_orders AS DOUBLE) >= 0 THEN pow(CAST(online_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'offline_orders' AS feature, CASE WHEN CAST(offline_orders AS DOUBLE) >= 0 THEN pow(CAST(offline_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'sessions' AS feature, CASE WHEN CAST(sessions AS DOUBLE) >= 0 THEN pow(CAST(sessions AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'store_visits' AS feature, CASE WHEN CAST(store_visits AS DOUBLE) >= 0 THEN pow(CAST(store_visits AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests' AS feature, CASE WHEN CAST(eye_tests AS DOUBLE) >= 0 THEN pow(CAST(eye_tests AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 4 AS category, CASE WHEN share_4 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests_12m' AS feature, CASE WHEN CAST(eye_tests_12m AS DOUBLE) >= 0 THEN pow(CAST(eye_tests_12m AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'tenure_years' AS feature, CASE WHEN coalesce(tenure_years, 0.0) >= 0 THEN pow(coalesce(tenure_years, 0.0), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'gross_orders' AS feature, CASE WHEN CAST(gross_orders AS DOUBLE) >= 0 THEN pow(CAST(gross_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'order_value' AS feature, CASE WHEN CAST(order_value AS DOUBLE) >= 0 THEN pow(CAST(order_value AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'basket_size' AS feature, CASE WHEN CAST(basket_size AS DOUBLE) >= 0 THEN pow(CAST(basket_size AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'return_share' AS feature, CASE WHEN CAST(return_share AS DOUBLE) >= 0 THEN pow(CAST(return_share AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_0' AS feature, CASE WHEN CAST(share_0 AS DOUBLE) >= 0 THEN pow(CAST(share_0 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_1' AS feature, CASE WHEN CAST(share_1 AS DOUBLE) >= 0 THEN pow(CAST(share_1 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_2' AS feature, CASE WHEN CAST(share_2 AS DOUBLE) >= 0 THEN pow(CAST(share_2 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_3' AS feature, CASE WHEN CAST(share_3 AS DOUBLE) >= 0 THEN pow(CAST(share_3 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_4' AS feature, CASE WHEN CAST(share_4 AS DOUBLE) >= 0 THEN pow(CAST(share_4 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_8' AS feature, CASE WHEN CAST(share_8 AS DOUBLE) >= 0 THEN pow(CAST(share_8 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_9' AS feature, CASE WHEN CAST(share_9 AS DOUBLE) >= 0 THEN pow(CAST(share_9 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_10' AS feature, CASE WHEN CAST(share_10 AS DOUBLE) >= 0 THEN pow(CAST(share_10 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_11' AS feature, CASE WHEN CAST(share_11 AS DOUBLE) >= 0 THEN pow(CAST(share_11 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_12' AS feature, CASE WHEN CAST(share_12 AS DOUBLE) >= 0 THEN pow(CAST(share_12 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'online_orders' AS feature, CASE WHEN CAST(online_orders AS DOUBLE) >= 0 THEN pow(CAST(online_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'offline_orders' AS feature, CASE WHEN CAST(offline_orders AS DOUBLE) >= 0 THEN pow(CAST(offline_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'sessions' AS feature, CASE WHEN CAST(sessions AS DOUBLE) >= 0 THEN pow(CAST(sessions AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'store_visits' AS feature, CASE WHEN CAST(store_visits AS DOUBLE) >= 0 THEN pow(CAST(store_visits AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests' AS feature, CASE WHEN CAST(eye_tests AS DOUBLE) >= 0 THEN pow(CAST(eye_tests AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 5 AS category, CASE WHEN share_5 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests_12m' AS feature, CASE WHEN CAST(eye_tests_12m AS DOUBLE) >= 0 THEN pow(CAST(eye_tests_12m AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'tenure_years' AS feature, CASE WHEN coalesce(tenure_years, 0.0) >= 0 THEN pow(coalesce(tenure_years, 0.0), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'gross_orders' AS feature, CASE WHEN CAST(gross_orders AS DOUBLE) >= 0 THEN pow(CAST(gross_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'order_value' AS feature, CASE WHEN CAST(order_value AS DOUBLE) >= 0 THEN pow(CAST(order_value AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'basket_size' AS feature, CASE WHEN CAST(basket_size AS DOUBLE) >= 0 THEN pow(CAST(basket_size AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'return_share' AS feature, CASE WHEN CAST(return_share AS DOUBLE) >= 0 THEN pow(CAST(return_share AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_0' AS feature, CASE WHEN CAST(share_0 AS DOUBLE) >= 0 THEN pow(CAST(share_0 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_1' AS feature, CASE WHEN CAST(share_1 AS DOUBLE) >= 0 THEN pow(CAST(share_1 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_2' AS feature, CASE WHEN CAST(share_2 AS DOUBLE) >= 0 THEN pow(CAST(share_2 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_7' AS feature, CASE WHEN CAST(share_7 AS DOUBLE) >= 0 THEN pow(CAST(share_7 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_4' AS feature, CASE WHEN CAST(share_4 AS DOUBLE) >= 0 THEN pow(CAST(share_4 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_5' AS feature, CASE WHEN CAST(share_5 AS DOUBLE) >= 0 THEN pow(CAST(share_5 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_8' AS feature, CASE WHEN CAST(share_8 AS DOUBLE) >= 0 THEN pow(CAST(share_8 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_9' AS feature, CASE WHEN CAST(share_9 AS DOUBLE) >= 0 THEN pow(CAST(share_9 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_10' AS feature, CASE WHEN CAST(share_10 AS DOUBLE) >= 0 THEN pow(CAST(share_10 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_11' AS feature, CASE WHEN CAST(share_11 AS DOUBLE) >= 0 THEN pow(CAST(share_11 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_12' AS feature, CASE WHEN CAST(share_12 AS DOUBLE) >= 0 THEN pow(CAST(share_12 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'online_orders' AS feature, CASE WHEN CAST(online_orders AS DOUBLE) >= 0 THEN pow(CAST(online_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'offline_orders' AS feature, CASE WHEN CAST(offline_orders AS DOUBLE) >= 0 THEN pow(CAST(offline_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'sessions' AS feature, CASE WHEN CAST(sessions AS DOUBLE) >= 0 THEN pow(CAST(sessions AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'store_visits' AS feature, CASE WHEN CAST(store_visits AS DOUBLE) >= 0 THEN pow(CAST(store_visits AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests' AS feature, CASE WHEN CAST(eye_tests AS DOUBLE) >= 0 THEN pow(CAST(eye_tests AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 6 AS category, CASE WHEN share_6 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests_12m' AS feature, CASE WHEN CAST(eye_tests_12m AS DOUBLE) >= 0 THEN pow(CAST(eye_tests_12m AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'tenure_years' AS feature, CASE WHEN coalesce(tenure_years, 0.0) >= 0 THEN pow(coalesce(tenure_years, 0.0), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'gross_orders' AS feature, CASE WHEN CAST(gross_orders AS DOUBLE) >= 0 THEN pow(CAST(gross_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'order_value' AS feature, CASE WHEN CAST(order_value AS DOUBLE) >= 0 THEN pow(CAST(order_value AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'basket_size' AS feature, CASE WHEN CAST(basket_size AS DOUBLE) >= 0 THEN pow(CAST(basket_size AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'return_share' AS feature, CASE WHEN CAST(return_share AS DOUBLE) >= 0 THEN pow(CAST(return_share AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_0' AS feature, CASE WHEN CAST(share_0 AS DOUBLE) >= 0 THEN pow(CAST(share_0 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_1' AS feature, CASE WHEN CAST(share_1 AS DOUBLE) >= 0 THEN pow(CAST(share_1 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_2' AS feature, CASE WHEN CAST(share_2 AS DOUBLE) >= 0 THEN pow(CAST(share_2 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_6' AS feature, CASE WHEN CAST(share_6 AS DOUBLE) >= 0 THEN pow(CAST(share_6 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_4' AS feature, CASE WHEN CAST(share_4 AS DOUBLE) >= 0 THEN pow(CAST(share_4 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_5' AS feature, CASE WHEN CAST(share_5 AS DOUBLE) >= 0 THEN pow(CAST(share_5 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_8' AS feature, CASE WHEN CAST(share_8 AS DOUBLE) >= 0 THEN pow(CAST(share_8 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_9' AS feature, CASE WHEN CAST(share_9 AS DOUBLE) >= 0 THEN pow(CAST(share_9 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_10' AS feature, CASE WHEN CAST(share_10 AS DOUBLE) >= 0 THEN pow(CAST(share_10 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_11' AS feature, CASE WHEN CAST(share_11 AS DOUBLE) >= 0 THEN pow(CAST(share_11 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'share_12' AS feature, CASE WHEN CAST(share_12 AS DOUBLE) >= 0 THEN pow(CAST(share_12 AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'online_orders' AS feature, CASE WHEN CAST(online_orders AS DOUBLE) >= 0 THEN pow(CAST(online_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'offline_orders' AS feature, CASE WHEN CAST(offline_orders AS DOUBLE) >= 0 THEN pow(CAST(offline_orders AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'sessions' AS feature, CASE WHEN CAST(sessions AS DOUBLE) >= 0 THEN pow(CAST(sessions AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'store_visits' AS feature, CASE WHEN CAST(store_visits AS DOUBLE) >= 0 THEN pow(CAST(store_visits AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests' AS feature, CASE WHEN CAST(eye_tests AS DOUBLE) >= 0 THEN pow(CAST(eye_tests AS DOUBLE), 0.33) END AS v FROM lf
  UNION ALL SELECT segment, customer_id, 7 AS category, CASE WHEN share_7 > 0 THEN 'target' ELSE 'compare' END AS cohort, 'eye_tests_12m' AS feature, CASE WHEN CAST(eye_tests_12m AS DOUBLE) >= 0 THEN pow(CAST(eye_tests_12m AS DOUBLE), 0.33) END AS v FROM lf),
st AS (SELECT segment, category, cohort, feature, count(v) AS n, stddev_samp(v) AS sd, min(v) AS vmin, max(v) AS vmax
       FROM lv WHERE v IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(v) >= 2 AND stddev_samp(v) > 0),
st2 AS (SELECT *, sd * pow(n, -0.2) AS h FROM st),
st3 AS (SELECT *, vmin - 3 * h AS g0, (vmax - vmin + 6 * h) / 199.0 AS step FROM st2),
grid AS (SELECT st3.*, g.i AS grid_index, g0 + g.i * step AS grid_value FROM st3, range(200) g(i)),
dens AS (SELECT g.segment, g.category, g.cohort, g.feature, CAST(g.grid_index AS INTEGER) AS grid_index, g.grid_value,
                sum(exp(-0.5 * pow((g.grid_value - l.v) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
         FROM grid g JOIN lv l ON g.segment = l.segment AND g.category = l.category AND g.cohort = l.cohort AND g.feature = l.feature
         WHERE l.v IS NOT NULL
         GROUP BY g.segment, g.category, g.cohort, g.feature, g.grid_index, g.grid_value, g.n, g.h),
nd AS (SELECT *, density / sum(density) OVER (PARTITION BY segment, category, cohort, feature) + 1e-10 AS pr FROM dens),
pq AS (SELECT t.segment, t.category, t.feature, t.pr AS p, c.pr AS q FROM nd t JOIN nd c
       ON t.segment = c.segment AND t.category = c.category AND t.feature = c.feature AND t.grid_index = c.grid_index
       WHERE t.cohort = 'target' AND c.cohort = 'compare'),
js AS (SELECT segment, category, feature, sum(p * ln(p / ((p + q) / 2)) + q * ln(q / ((p + q) / 2))) / 2 AS js FROM pq GROUP BY 1, 2, 3),
dw AS (SELECT *, CASE WHEN sum(js) OVER (PARTITION BY segment, category) = 0 THEN NULL
                  ELSE js / sum(js) OVER (PARTITION BY segment, category) END AS weight FROM js)
SELECT * FROM dw
