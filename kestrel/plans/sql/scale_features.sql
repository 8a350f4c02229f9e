-- Standardisation of Time and Amount on valid rows (population deviation); V columns pass through.
WITH v AS (SELECT DISTINCT ON (txn_id) * FROM card_txns WHERE (isfinite(Time) AND Time::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V1) AND V1::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V2) AND V2::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V3) AND V3::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V4) AND V4::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V5) AND V5::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V6) AND V6::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V7) AND V7::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V8) AND V8::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V9) AND V9::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V10) AND V10::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V11) AND V11::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V12) AND V12::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V13) AND V13::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V14) AND V14::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V15) AND V15::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V16) AND V16::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V17) AND V17::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V18) AND V18::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V19) AND V19::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V20) AND V20::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V21) AND V21::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V22) AND V22::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V23) AND V23::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V24) AND V24::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V25) AND V25::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V26) AND V26::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V27) AND V27::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V28) AND V28::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(Amount) AND Amount::VARCHAR NOT IN ('nan', '-nan')) AND Amount >= 0 AND Class IN (0, 1))
SELECT 1 AS position, 'Time' AS feature, avg(Time) AS center, CASE WHEN stddev_pop(Time) = 0 THEN 1.0 ELSE stddev_pop(Time) END AS scale FROM v
UNION ALL SELECT 2, 'V1', 0.0, 1.0
UNION ALL SELECT 3, 'V2', 0.0, 1.0
UNION ALL SELECT 4, 'V3', 0.0, 1.0
UNION ALL SELECT 5, 'V4', 0.0, 1.0
UNION ALL SELECT 6, 'V5', 0.0, 1.0
UNION ALL SELECT 7, 'V6', 0.0, 1.0
UNION ALL SELECT 8, 'V7', 0.0, 1.0
UNION ALL SELECT 9, 'V8', 0.0, 1.0
UNION ALL SELECT 10, 'V9', 0.0, 1.0
UNION ALL SELECT 11, 'V10', 0.0, 1.0
UNION ALL SELECT 12, 'V11', 0.0, 1.0
UNION ALL SELECT 13, 'V12', 0.0, 1.0
UNION ALL SELECT 14, 'V13', 0.0, 1.0
UNION ALL SELECT 15, 'V14', 0.0, 1.0
UNION ALL SELECT 16, 'V15', 0.0, 1.0
UNION ALL SELECT 17, 'V16', 0.0, 1.0
UNION ALL SELECT 18, 'V17', 0.0, 1.0
UNION ALL SELECT 19, 'V18', 0.0, 1.0
UNION ALL SELECT 20, 'V19', 0.0, 1.0
UNION ALL SELECT 21, 'V20', 0.0, 1.0
UNION ALL SELECT 22, 'V21', 0.0, 1.0
UNION ALL SELECT 23, 'V22', 0.0, 1.0
UNION ALL SELECT 24, 'V23', 0.0, 1.0
UNION ALL SELECT 25, 'V24', 0.0, 1.0
UNION ALL SELECT 26, 'V25', 0.0, 1.0
UNION ALL SELECT 27, 'V26', 0.0, 1.0
UNION ALL SELECT 28, 'V27', 0.0, 1.0
UNION ALL SELECT 29, 'V28', 0.0, 1.0
UNION ALL SELECT 30 AS position, 'Amount' AS feature, avg(Amount) AS center, CASE WHEN stddev_pop(Amount) = 0 THEN 1.0 ELSE stddev_pop(Amount) END AS scale FROM v
