-- Mean and sample deviation of Amount, Time and V1..V4 over valid rows.
WITH v AS (SELECT DISTINCT ON (txn_id) * FROM card_txns WHERE (isfinite(Time) AND Time::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V1) AND V1::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V2) AND V2::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V3) AND V3::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V4) AND V4::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V5) AND V5::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V6) AND V6::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V7) AND V7::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V8) AND V8::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V9) AND V9::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V10) AND V10::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V11) AND V11::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V12) AND V12::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V13) AND V13::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V14) AND V14::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V15) AND V15::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V16) AND V16::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V17) AND V17::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V18) AND V18::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V19) AND V19::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V20) AND V20::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V21) AND V21::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V22) AND V22::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V23) AND V23::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V24) AND V24::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V25) AND V25::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V26) AND V26::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V27) AND V27::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V28) AND V28::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(Amount) AND Amount::VARCHAR NOT IN ('nan', '-nan')) AND Amount >= 0 AND Class IN (0, 1))
SELECT feature, mean, std, rows FROM (
    SELECT 1 AS o, 'Amount' AS feature, avg(Amount) AS mean, stddev_samp(Amount) AS std, count(*) AS rows FROM v
    UNION ALL SELECT 2, 'Time', avg(Time), stddev_samp(Time), count(*) FROM v
    UNION ALL SELECT 3, 'V1', avg(V1), stddev_samp(V1), count(*) FROM v
    UNION ALL SELECT 4, 'V2', avg(V2), stddev_samp(V2), count(*) FROM v
    UNION ALL SELECT 5, 'V3', avg(V3), stddev_samp(V3), count(*) FROM v
    UNION ALL SELECT 6, 'V4', avg(V4), stddev_samp(V4), count(*) FROM v
) ORDER BY o
