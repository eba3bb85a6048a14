-- Room nights per active day by month, brand and rating band.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn
                 FROM hotel_bookings) WHERE rn = 1
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, rating_band FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL SELECT 'B', hotel_id_b, rating_band FROM hotels WHERE hotel_id_b IS NOT NULL
), rp AS (
  SELECT c.booking_date, c.brand, coalesce(d.rating_band, '<=2') AS rating_band, coalesce(sum(c.room_nights), 0) AS room_nights
  FROM cur c LEFT JOIN dim d ON c.brand = d.brand AND c.hotel_id = d.hotel_id GROUP BY 1, 2, 3
), act AS (
  SELECT CAST(date_trunc('month', booking_date) AS DATE) AS m, brand, count(DISTINCT booking_date) AS active_days
  FROM rp GROUP BY 1, 2
)
SELECT CAST(date_trunc('month', rp.booking_date) AS DATE) AS month_start, rp.brand, rp.rating_band,
       CAST(sum(rp.room_nights) AS BIGINT) AS room_nights, CAST(any_value(a.active_days) AS BIGINT) AS active_days,
       sum(rp.room_nights) / any_value(a.active_days) AS room_nights_per_day
FROM rp JOIN act a ON CAST(date_trunc('month', rp.booking_date) AS DATE) = a.m AND rp.brand = a.brand
GROUP BY 1, 2, 3
