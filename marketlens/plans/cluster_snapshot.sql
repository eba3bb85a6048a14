-- Cluster A-D production for 2025-06-24..2025-06-30 and for 2025-06-30.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn
                 FROM hotel_bookings) WHERE rn = 1
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, cluster FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL SELECT 'B', hotel_id_b, cluster FROM hotels WHERE hotel_id_b IS NOT NULL
), latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM hotel_visits GROUP BY 1),
lines AS (
  SELECT v.brand,
         coalesce(v.visit_date, CAST(strptime(regexp_extract(v.file_name, '(\d{8})', 1), '%Y%m%d') AS DATE)) AS visit_date,
         CASE WHEN v.channel = 'web' THEN substr(v.hotel_ref, 7) ELSE v.hotel_ref END AS hotel_id, v.visits, v.orders
  FROM hotel_visits v JOIN latest l ON v.file_name = l.file_name AND v.loaded_at = l.loaded_at
), b AS (
  SELECT d.cluster,
    sum(c.room_nights) AS rn7, sum(c.gmv) AS g7,
    sum(c.room_nights) FILTER (WHERE c.booking_date = DATE '2025-06-30') AS rn1,
    sum(c.gmv) FILTER (WHERE c.booking_date = DATE '2025-06-30') AS g1
  FROM cur c JOIN dim d ON c.brand = d.brand AND c.hotel_id = d.hotel_id
  WHERE c.booking_date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30' GROUP BY 1
), v AS (
  SELECT d.cluster, sum(l.visits) AS v7, sum(l.orders) AS o7,
    sum(l.visits) FILTER (WHERE l.visit_date = DATE '2025-06-30') AS v1,
    sum(l.orders) FILTER (WHERE l.visit_date = DATE '2025-06-30') AS o1
  FROM lines l JOIN dim d ON l.brand = d.brand AND l.hotel_id = d.hotel_id
  WHERE l.hotel_id <> '' AND l.visit_date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30' GROUP BY 1
), k AS (SELECT unnest(['A', 'B', 'C', 'D']) AS cluster)
SELECT k.cluster,
  CAST(coalesce(rn7, 0) AS BIGINT) AS room_nights_7d, CAST(coalesce(g7, 0) AS DECIMAL(28,2)) AS gmv_7d,
  CAST(coalesce(v7, 0) AS BIGINT) AS visits_7d, CAST(coalesce(o7, 0) AS BIGINT) AS orders_7d,
  CAST(coalesce(rn1, 0) AS BIGINT) AS room_nights_1d, CAST(coalesce(g1, 0) AS DECIMAL(28,2)) AS gmv_1d,
  CAST(coalesce(v1, 0) AS BIGINT) AS visits_1d, CAST(coalesce(o1, 0) AS BIGINT) AS orders_1d,
  CASE WHEN coalesce(rn7, 0) = 0 THEN NULL ELSE CAST(g7 AS DOUBLE) / rn7 END AS gmv_per_room_night_7d,
  CASE WHEN coalesce(v7, 0) = 0 THEN NULL ELSE CAST(coalesce(o7, 0) AS DOUBLE) / v7 END AS orders_per_visit_7d
FROM k LEFT JOIN b ON k.cluster = b.cluster LEFT JOIN v ON k.cluster = v.cluster
