-- Row-level checks per snapshot.
WITH c AS (
    SELECT snapshot, count(*) AS rows,
           count(*) FILTER (WHERE Time IS NULL OR (isnan(Time) OR Time::VARCHAR IN ('nan', '-nan')) OR V1 IS NULL OR (isnan(V1) OR V1::VARCHAR IN ('nan', '-nan')) OR V2 IS NULL OR (isnan(V2) OR V2::VARCHAR IN ('nan', '-nan')) OR V3 IS NULL OR (isnan(V3) OR V3::VARCHAR IN ('nan', '-nan')) OR V4 IS NULL OR (isnan(V4) OR V4::VARCHAR IN ('nan', '-nan')) OR V5 IS NULL OR (isnan(V5) OR V5::VARCHAR IN ('nan', '-nan')) OR V6 IS NULL OR (isnan(V6) OR V6::VARCHAR IN ('nan', '-nan')) OR V7 IS NULL OR (isnan(V7) OR V7::VARCHAR IN ('nan', '-nan')) OR V8 IS NULL OR (isnan(V8) OR V8::VARCHAR IN ('nan', '-nan')) OR V9 IS NULL OR (isnan(V9) OR V9::VARCHAR IN ('nan', '-nan')) OR V10 IS NULL OR (isnan(V10) OR V10::VARCHAR IN ('nan', '-nan')) OR V11 IS NULL OR (isnan(V11) OR V11::VARCHAR IN ('nan', '-nan')) OR V12 IS NULL OR (isnan(V12) OR V12::VARCHAR IN ('nan', '-nan')) OR V13 IS NULL OR (isnan(V13) OR V13::VARCHAR IN ('nan', '-nan')) OR V14 IS NULL OR (isnan(V14) OR V14::VARCHAR IN ('nan', '-nan')) OR V15 IS NULL OR (isnan(V15) OR V15::VARCHAR IN ('nan', '-nan')) OR V16 IS NULL OR (isnan(V16) OR V16::VARCHAR IN ('nan', '-nan')) OR V17 IS NULL OR (isnan(V17) OR V17::VARCHAR IN ('nan', '-nan')) OR V18 IS NULL OR (isnan(V18) OR V18::VARCHAR IN ('nan', '-nan')) OR V19 IS NULL OR (isnan(V19) OR V19::VARCHAR IN ('nan', '-nan')) OR V20 IS NULL OR (isnan(V20) OR V20::VARCHAR IN ('nan', '-nan')) OR V21 IS NULL OR (isnan(V21) OR V21::VARCHAR IN ('nan', '-nan')) OR V22 IS NULL OR (isnan(V22) OR V22::VARCHAR IN ('nan', '-nan')) OR V23 IS NULL OR (isnan(V23) OR V23::VARCHAR IN ('nan', '-nan')) OR V24 IS NULL OR (isnan(V24) OR V24::VARCHAR IN ('nan', '-nan')) OR V25 IS NULL OR (isnan(V25) OR V25::VARCHAR IN ('nan', '-nan')) OR V26 IS NULL OR (isnan(V26) OR V26::VARCHAR IN ('nan', '-nan')) OR V27 IS NULL OR (isnan(V27) OR V27::VARCHAR IN ('nan', '-nan')) OR V28 IS NULL OR (isnan(V28) OR V28::VARCHAR IN ('nan', '-nan')) OR Amount IS NULL OR (isnan(Amount) OR Amount::VARCHAR IN ('nan', '-nan')) OR Class IS NULL) AS null_rows,
           count(*) FILTER (WHERE isinf(Time) OR isinf(V1) OR isinf(V2) OR isinf(V3) OR isinf(V4) OR isinf(V5) OR isinf(V6) OR isinf(V7) OR isinf(V8) OR isinf(V9) OR isinf(V10) OR isinf(V11) OR isinf(V12) OR isinf(V13) OR isinf(V14) OR isinf(V15) OR isinf(V16) OR isinf(V17) OR isinf(V18) OR isinf(V19) OR isinf(V20) OR isinf(V21) OR isinf(V22) OR isinf(V23) OR isinf(V24) OR isinf(V25) OR isinf(V26) OR isinf(V27) OR isinf(V28) OR isinf(Amount)) AS non_finite_rows,
           count(*) FILTER (WHERE Amount < 0) AS negative_amount_rows,
           count(*) FILTER (WHERE Class IS NOT NULL AND trunc(Class) NOT IN (0, 1)) AS bad_label_rows
    FROM card_txns GROUP BY snapshot
)
SELECT *, CASE WHEN null_rows > 0 THEN 'nulls' WHEN non_finite_rows > 0 THEN 'non_finite'
               WHEN negative_amount_rows > 0 THEN 'negative_amount' WHEN bad_label_rows > 0 THEN 'bad_label' END AS first_failure,
       null_rows + non_finite_rows + negative_amount_rows + bad_label_rows = 0 AS passes
FROM c
