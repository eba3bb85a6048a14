-- Lifetime matrix of the 2025-07-01 snapshot.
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
lm AS (SELECT customer_id, segment,
  sign(order_value) * pow(abs(order_value), 0.33) AS order_value,
  sign(basket_size) * pow(abs(basket_size), 0.33) AS basket_size,
  sign(return_share) * pow(abs(return_share), 0.33) AS return_share,
  sign(share_0) * pow(abs(share_0), 0.33) AS share_0,
  sign(share_1) * pow(abs(share_1), 0.33) AS share_1,
  sign(share_2) * pow(abs(share_2), 0.33) AS share_2,
  sign(share_3) * pow(abs(share_3), 0.33) AS share_3,
  sign(share_4) * pow(abs(share_4), 0.33) AS share_4,
  sign(share_8) * pow(abs(share_8), 0.33) AS share_8,
  sign(share_9) * pow(abs(share_9), 0.33) AS share_9,
  sign(share_10) * pow(abs(share_10), 0.33) AS share_10,
  sign(share_11) * pow(abs(share_11), 0.33) AS share_11,
  sign(share_12) * pow(abs(share_12), 0.33) AS share_12,
  sign(share_13) * pow(abs(share_13), 0.33) AS share_13,
  sign(online_orders) * pow(abs(online_orders), 0.33) AS online_orders,
  sign(offline_orders) * pow(abs(offline_orders), 0.33) AS offline_orders,
  sign(sessions) * pow(abs(sessions), 0.33) AS sessions,
  sign(store_visits) * pow(abs(store_visits), 0.33) AS store_visits,
  sign(eye_tests) * pow(abs(eye_tests), 0.33) AS eye_tests,
  sign(eye_tests_12m) * pow(abs(eye_tests_12m), 0.33) AS eye_tests_12m,
  sign(online_orders_30d_flag) * pow(abs(online_orders_30d_flag), 0.33) AS online_orders_30d_flag,
  sign(offline_orders_30d_flag) * pow(abs(offline_orders_30d_flag), 0.33) AS offline_orders_30d_flag,
  sign(sessions_30d_flag) * pow(abs(sessions_30d_flag), 0.33) AS sessions_30d_flag,
  sign(store_visits_30d_flag) * pow(abs(store_visits_30d_flag), 0.33) AS store_visits_30d_flag,
  sign(eye_tests_30d_flag) * pow(abs(eye_tests_30d_flag), 0.33) AS eye_tests_30d_flag,
  CAST(CASE WHEN membership = '1 year' THEN 1 ELSE 0 END AS INTEGER) AS membership_1_year,
  CAST(CASE WHEN membership = '2 year' THEN 1 ELSE 0 END AS INTEGER) AS membership_2_year,
  CAST(CASE WHEN membership = 'Expired' THEN 1 ELSE 0 END AS INTEGER) AS membership_expired,
  CAST(CASE WHEN membership = 'More than 2 years' THEN 1 ELSE 0 END AS INTEGER) AS membership_more_than_2_years,
  CAST(CASE WHEN membership = 'Not Bought' THEN 1 ELSE 0 END AS INTEGER) AS membership_not_bought,
  CAST(CASE WHEN frequency_band = 'More than 3' THEN 1 ELSE 0 END AS INTEGER) AS frequency_band_more_than_3,
  CAST(CASE WHEN frequency_band = 'Up to 3' THEN 1 ELSE 0 END AS INTEGER) AS frequency_band_up_to_3,
  CAST(CASE WHEN recency_bucket = '0 to 12 Months' THEN 1 ELSE 0 END AS INTEGER) AS recency_bucket_0_to_12_months,
  CAST(CASE WHEN recency_bucket = '12 to 24 Months' THEN 1 ELSE 0 END AS INTEGER) AS recency_bucket_12_to_24_months,
  CAST(CASE WHEN recency_bucket = '24+ Months' THEN 1 ELSE 0 END AS INTEGER) AS recency_bucket_24_months,
  CAST(CASE WHEN recency_bucket = 'Unknown' THEN 1 ELSE 0 END AS INTEGER) AS recency_bucket_unknown,
  CAST(CASE WHEN age_bucket = '10-20' THEN 1 ELSE 0 END AS INTEGER) AS age_bucket_10_20,
  CAST(CASE WHEN age_bucket = '18-30' THEN 1 ELSE 0 END AS INTEGER) AS age_bucket_18_30,
  CAST(CASE WHEN age_bucket = '30-40' THEN 1 ELSE 0 END AS INTEGER) AS age_bucket_30_40,
  CAST(CASE WHEN age_bucket = '40-60' THEN 1 ELSE 0 END AS INTEGER) AS age_bucket_40_60,
  CAST(CASE WHEN age_bucket = 'Above 60' THEN 1 ELSE 0 END AS INTEGER) AS age_bucket_above_60,
  CAST(CASE WHEN age_bucket = 'Other' THEN 1 ELSE 0 END AS INTEGER) AS age_bucket_other,
  CAST(CASE WHEN age_bucket = 'Under 10' THEN 1 ELSE 0 END AS INTEGER) AS age_bucket_under_10,
  CAST(CASE WHEN age_bucket = 'Unknown' THEN 1 ELSE 0 END AS INTEGER) AS age_bucket_unknown,
  CAST(CASE WHEN gender = 'Female' THEN 1 ELSE 0 END AS INTEGER) AS gender_female,
  CAST(CASE WHEN gender = 'Kid' THEN 1 ELSE 0 END AS INTEGER) AS gender_kid,
  CAST(CASE WHEN gender = 'Male' THEN 1 ELSE 0 END AS INTEGER) AS gender_male,
  CAST(CASE WHEN gender = 'Online' THEN 1 ELSE 0 END AS INTEGER) AS gender_online,
  CAST(CASE WHEN gender = 'Unknown' THEN 1 ELSE 0 END AS INTEGER) AS gender_unknown,
  CAST(CASE WHEN location = 'Metro' THEN 1 ELSE 0 END AS INTEGER) AS location_metro,
  CAST(CASE WHEN location = 'Non-Metro' THEN 1 ELSE 0 END AS INTEGER) AS location_non_metro,
  CAST(CASE WHEN location = 'Unknown' THEN 1 ELSE 0 END AS INTEGER) AS location_unknown
FROM lf)
SELECT * FROM lm
