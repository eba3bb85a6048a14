-- Visits per day, brand and geography from the current visit files.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM hotel_visits GROUP BY 1),
lines AS (
  SELECT v.brand,
         coalesce(v.visit_date, CAST(strptime(regexp_extract(v.file_name, '(\d{8})', 1), '%Y%m%d') AS DATE)) AS visit_date,
         CASE WHEN v.channel = 'web' THEN substr(v.hotel_ref, 7) ELSE v.hotel_ref END AS hotel_id,
         v.visits
  FROM hotel_visits v JOIN latest l ON v.file_name = l.file_name AND v.loaded_at = l.loaded_at
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, city, state, city_tier, city_type, cluster FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL
  SELECT 'B', hotel_id_b, city, state, city_tier, city_type, cluster FROM hotels WHERE hotel_id_b IS NOT NULL
)
SELECT l.visit_date, l.brand, d.city, d.state, coalesce(d.city_tier, 'Tier 3') AS city_tier,
       coalesce(d.city_type, 'Business') AS city_type, coalesce(d.cluster, 'F') AS cluster,
       CAST(coalesce(sum(l.visits), 0) AS BIGINT) AS visits
FROM lines l LEFT JOIN dim d ON l.brand = d.brand AND l.hotel_id = d.hotel_id
WHERE l.hotel_id IS NOT NULL AND l.hotel_id <> '' AND d.city IS NOT NULL AND d.state IS NOT NULL
  AND l.visit_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
