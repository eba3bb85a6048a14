-- Promoters, passives, detractors and responses per response day, brand and hotel category.
WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM guest_surveys WHERE score BETWEEN 0 AND 10
), dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, price_bucket, segment, flag_le_1000, flag_gs, flag_alt_accommodation FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL
  SELECT 'B', hotel_id_b, price_bucket, segment, flag_le_1000, flag_gs, flag_alt_accommodation FROM hotels WHERE hotel_id_b IS NOT NULL
)
SELECT CAST(r.responded_at AS DATE) AS response_date, r.brand, d.price_bucket, d.segment,
       d.flag_le_1000, d.flag_gs, d.flag_alt_accommodation,
       CAST(count(*) FILTER (WHERE score >= 9) AS BIGINT) AS promoters,
       CAST(count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS BIGINT) AS passives,
       CAST(count(*) FILTER (WHERE score <= 6) AS BIGINT) AS detractors,
       CAST(count(*) AS BIGINT) AS responses
FROM r JOIN dim d ON r.brand = d.brand AND r.hotel_id = d.hotel_id
WHERE d.price_bucket IS NOT NULL AND d.segment IS NOT NULL AND d.flag_le_1000 IS NOT NULL
  AND d.flag_gs IS NOT NULL AND d.flag_alt_accommodation IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
