-- Room nights per day, brand and rating band.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn
                 FROM hotel_bookings) WHERE rn = 1
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, rating_band FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL
  SELECT 'B', hotel_id_b, rating_band FROM hotels WHERE hotel_id_b IS NOT NULL
)
SELECT c.booking_date, c.brand, coalesce(d.rating_band, '<=2') AS rating_band,
       CAST(coalesce(sum(c.room_nights), 0) AS BIGINT) AS room_nights
FROM cur c LEFT JOIN dim d ON c.brand = d.brand AND c.hotel_id = d.hotel_id
GROUP BY 1, 2, 3
