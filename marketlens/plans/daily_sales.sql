-- Daily sales per booking date, brand, price bucket, segment and cluster.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn
    FROM hotel_bookings) WHERE rn = 1
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, price_bucket, segment, cluster FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL
  SELECT 'B', hotel_id_b, price_bucket, segment, cluster FROM hotels WHERE hotel_id_b IS NOT NULL
)
SELECT c.booking_date, c.brand,
       coalesce(d.price_bucket, 'Others') AS price_bucket,
       coalesce(d.segment, 'Independent') AS segment,
       coalesce(d.cluster, 'NA') AS cluster,
       CAST(coalesce(sum(c.bookings), 0) AS BIGINT) AS bookings,
       CAST(coalesce(sum(c.room_nights), 0) AS BIGINT) AS room_nights,
       CAST(coalesce(sum(c.gmv), 0) AS DECIMAL(28,2)) AS gmv,
       CAST(coalesce(sum(c.gross_revenue), 0) AS DECIMAL(28,2)) AS gross_revenue,
       CAST(coalesce(sum(c.selling_price), 0) AS DECIMAL(28,2)) AS selling_price,
       CAST(coalesce(sum(c.fee), 0) AS DECIMAL(28,2)) AS fee
FROM cur c LEFT JOIN dim d ON c.brand = d.brand AND c.hotel_id = d.hotel_id
GROUP BY 1, 2, 3, 4, 5
