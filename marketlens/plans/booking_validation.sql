-- Current bookings that fail a check, with the first failed reason.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY ingested_at DESC) AS rn
                 FROM hotel_bookings) WHERE rn = 1
), known AS (
  SELECT DISTINCT 'A' AS brand, hotel_id_a AS hotel_id FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION SELECT DISTINCT 'B', hotel_id_b FROM hotels WHERE hotel_id_b IS NOT NULL
), r AS (
  SELECT c.booking_id, c.brand, c.hotel_id, c.booking_date,
    CASE WHEN c.hotel_id IS NULL OR trim(c.hotel_id) = '' THEN 'missing_hotel'
         WHEN k.hotel_id IS NULL THEN 'unknown_hotel'
         WHEN c.gmv < 0 OR c.selling_price < 0 THEN 'negative_amount'
         WHEN c.checkout < c.checkin THEN 'bad_stay' END AS reason
  FROM cur c LEFT JOIN known k ON c.brand = k.brand AND c.hotel_id = k.hotel_id
)
SELECT * FROM r WHERE reason IS NOT NULL
