-- Daily visits and orders per day, brand, price bucket, segment and cluster.
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM hotel_visits GROUP BY 1),
lines AS (
  SELECT v.brand,
         coalesce(v.visit_date, CAST(strptime(regexp_extract(v.file_name, '(\d{8})', 1), '%Y%m%d') AS DATE)) AS visit_date,
         CASE WHEN v.channel = 'web' THEN substr(v.hotel_ref, 7) ELSE v.hotel_ref END AS hotel_id,
         v.visits, v.orders
  FROM hotel_visits v JOIN latest l ON v.file_name = l.file_name AND v.loaded_at = l.loaded_at
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, price_bucket, segment, cluster FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL
  SELECT 'B', hotel_id_b, price_bucket, segment, cluster FROM hotels WHERE hotel_id_b IS NOT NULL
)
SELECT l.visit_date, l.brand,
       coalesce(d.price_bucket, 'Others') AS price_bucket,
       coalesce(d.segment, 'Independent') AS segment,
       coalesce(d.cluster, 'NA') AS cluster,
       CAST(coalesce(sum(l.visits), 0) AS BIGINT) AS visits,
       CAST(coalesce(sum(l.orders), 0) AS BIGINT) AS orders
FROM lines l LEFT JOIN dim d ON l.brand = d.brand AND l.hotel_id = d.hotel_id
WHERE l.hotel_id IS NOT NULL AND l.hotel_id <> ''
GROUP BY 1, 2, 3, 4, 5
