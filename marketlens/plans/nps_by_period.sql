-- NPS by day, Monday week and month, overall and per segment, per brand.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM guest_surveys WHERE score BETWEEN 0 AND 10),
dim AS (
  SELECT 'A' AS brand, hotel_id_a AS hotel_id, price_bucket, segment, flag_le_1000, flag_gs, flag_alt_accommodation FROM hotels WHERE hotel_id_a IS NOT NULL
  UNION ALL
  SELECT 'B', hotel_id_b, price_bucket, segment, flag_le_1000, flag_gs, flag_alt_accommodation FROM hotels WHERE hotel_id_b IS NOT NULL
), c AS (
  SELECT CAST(r.responded_at AS DATE) AS d, r.brand, d.segment, r.score
  FROM r JOIN dim d ON r.brand = d.brand AND r.hotel_id = d.hotel_id
  WHERE d.price_bucket IS NOT NULL AND d.segment IS NOT NULL AND d.flag_le_1000 IS NOT NULL
    AND d.flag_gs IS NOT NULL AND d.flag_alt_accommodation IS NOT NULL
), p AS (
  SELECT 'day' AS period_type, d AS period_start, brand, segment, score FROM c
  UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), brand, segment, score FROM c
  UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), brand, segment, score FROM c
), pc AS (
  SELECT period_type, period_start, brand, 'All' AS category, score FROM p
  UNION ALL SELECT period_type, period_start, brand, segment, score FROM p
)
SELECT period_type, period_start, brand, category,
       CAST(count(*) FILTER (WHERE score >= 9) AS BIGINT) AS promoters,
       CAST(count(*) FILTER (WHERE score BETWEEN 7 AND 8) AS BIGINT) AS passives,
       CAST(count(*) FILTER (WHERE score <= 6) AS BIGINT) AS detractors,
       CAST(count(*) AS BIGINT) AS responses,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM pc GROUP BY 1, 2, 3, 4
