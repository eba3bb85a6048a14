-- Daily sales report totals against current-booking totals per day and brand.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn
                 FROM hotel_bookings) WHERE rn = 1
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL SELECT 'B', hotel_id_b FROM hotels WHERE hotel_id_b IS NOT NULL
), feed AS (
  SELECT booking_date, brand, CAST(coalesce(sum(gmv), 0) AS DECIMAL(28,2)) AS feed_gmv,
         CAST(coalesce(sum(room_nights), 0) AS BIGINT) AS feed_room_nights FROM cur GROUP BY 1, 2
), rep AS (
  SELECT c.booking_date, c.brand, CAST(coalesce(sum(c.gmv), 0) AS DECIMAL(28,2)) AS report_gmv,
         CAST(coalesce(sum(c.room_nights), 0) AS BIGINT) AS report_room_nights
  FROM cur c LEFT JOIN dim d ON c.brand = d.brand AND c.hotel_id = d.hotel_id GROUP BY 1, 2
)
SELECT f.booking_date, f.brand, f.feed_gmv, coalesce(r.report_gmv, 0) AS report_gmv,
       CAST(coalesce(r.report_gmv, 0) - f.feed_gmv AS DECIMAL(28,2)) AS gmv_excess,
       f.feed_room_nights, CAST(coalesce(r.report_room_nights, 0) AS BIGINT) AS report_room_nights,
       CAST(coalesce(r.report_room_nights, 0) - f.feed_room_nights AS BIGINT) AS room_nights_excess
FROM feed f LEFT JOIN rep r ON f.booking_date = r.booking_date AND f.brand = r.brand
