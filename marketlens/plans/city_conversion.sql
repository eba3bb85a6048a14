-- Thirty-day production and conversion per geography level, as_of 2025-07-01.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn
                 FROM hotel_bookings) WHERE rn = 1
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, city, state, city_tier, city_type, cluster FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL
  SELECT 'B', hotel_id_b, city, state, city_tier, city_type, cluster FROM hotels WHERE hotel_id_b IS NOT NULL
), latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM hotel_visits GROUP BY 1),
lines AS (
  SELECT v.brand,
         coalesce(v.visit_date, CAST(strptime(regexp_extract(v.file_name, '(\d{8})', 1), '%Y%m%d') AS DATE)) AS visit_date,
         CASE WHEN v.channel = 'web' THEN substr(v.hotel_ref, 7) ELSE v.hotel_ref END AS hotel_id, v.visits
  FROM hotel_visits v JOIN latest l ON v.file_name = l.file_name AND v.loaded_at = l.loaded_at
), rows AS (
  SELECT d.city, d.state, coalesce(d.city_tier, 'Tier 3') AS city_tier, coalesce(d.city_type, 'Business') AS city_type,
         coalesce(d.cluster, 'F') AS cluster, coalesce(c.room_nights, 0) AS room_nights, 0 AS visits
  FROM cur c JOIN dim d ON c.brand = d.brand AND c.hotel_id = d.hotel_id
  WHERE d.city IS NOT NULL AND d.state IS NOT NULL AND c.booking_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  UNION ALL
  SELECT d.city, d.state, coalesce(d.city_tier, 'Tier 3'), coalesce(d.city_type, 'Business'),
         coalesce(d.cluster, 'F'), 0, coalesce(l.visits, 0)
  FROM lines l JOIN dim d ON l.brand = d.brand AND l.hotel_id = d.hotel_id
  WHERE l.hotel_id <> '' AND d.city IS NOT NULL AND d.state IS NOT NULL
    AND l.visit_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
), lv AS (
  SELECT 'cluster' AS level, cluster AS value, room_nights, visits FROM rows
  UNION ALL SELECT 'city_tier', city_tier, room_nights, visits FROM rows
  UNION ALL SELECT 'city_type', city_type, room_nights, visits FROM rows
  UNION ALL SELECT 'city', city, room_nights, visits FROM rows
  UNION ALL SELECT 'state', state, room_nights, visits FROM rows
)
SELECT level, value, CAST(sum(room_nights) AS BIGINT) AS room_nights, CAST(sum(visits) AS BIGINT) AS visits,
       CASE WHEN sum(visits) = 0 THEN NULL ELSE 100.0 * sum(room_nights) / sum(visits) END AS conversion
FROM lv GROUP BY 1, 2
