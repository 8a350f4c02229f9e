-- Each rejected transaction with its first fault and the column causing it.
WITH tx AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
f AS (
    SELECT txn_id, snapshot, CASE WHEN Time IS NULL OR (isnan(Time) OR Time::VARCHAR IN ('nan', '-nan')) THEN 'Time' WHEN V1 IS NULL OR (isnan(V1) OR V1::VARCHAR IN ('nan', '-nan')) THEN 'V1' WHEN V2 IS NULL OR (isnan(V2) OR V2::VARCHAR IN ('nan', '-nan')) THEN 'V2' WHEN V3 IS NULL OR (isnan(V3) OR V3::VARCHAR IN ('nan', '-nan')) THEN 'V3' WHEN V4 IS NULL OR (isnan(V4) OR V4::VARCHAR IN ('nan', '-nan')) THEN 'V4' WHEN V5 IS NULL OR (isnan(V5) OR V5::VARCHAR IN ('nan', '-nan')) THEN 'V5' WHEN V6 IS NULL OR (isnan(V6) OR V6::VARCHAR IN ('nan', '-nan')) THEN 'V6' WHEN V7 IS NULL OR (isnan(V7) OR V7::VARCHAR IN ('nan', '-nan')) THEN 'V7' WHEN V8 IS NULL OR (isnan(V8) OR V8::VARCHAR IN ('nan', '-nan')) THEN 'V8' WHEN V9 IS NULL OR (isnan(V9) OR V9::VARCHAR IN ('nan', '-nan')) THEN 'V9' WHEN V10 IS NULL OR (isnan(V10) OR V10::VARCHAR IN ('nan', '-nan')) THEN 'V10' WHEN V11 IS NULL OR (isnan(V11) OR V11::VARCHAR IN ('nan', '-nan')) THEN 'V11' WHEN V12 IS NULL OR (isnan(V12) OR V12::VARCHAR IN ('nan', '-nan')) THEN 'V12' WHEN V13 IS NULL OR (isnan(V13) OR V13::VARCHAR IN ('nan', '-nan')) THEN 'V13' WHEN V14 IS NULL OR (isnan(V14) OR V14::VARCHAR IN ('nan', '-nan')) THEN 'V14' WHEN V15 IS NULL OR (isnan(V15) OR V15::VARCHAR IN ('nan', '-nan')) THEN 'V15' WHEN V16 IS NULL OR (isnan(V16) OR V16::VARCHAR IN ('nan', '-nan')) THEN 'V16' WHEN V17 IS NULL OR (isnan(V17) OR V17::VARCHAR IN ('nan', '-nan')) THEN 'V17' WHEN V18 IS NULL OR (isnan(V18) OR V18::VARCHAR IN ('nan', '-nan')) THEN 'V18' WHEN V19 IS NULL OR (isnan(V19) OR V19::VARCHAR IN ('nan', '-nan')) THEN 'V19' WHEN V20 IS NULL OR (isnan(V20) OR V20::VARCHAR IN ('nan', '-nan')) THEN 'V20' WHEN V21 IS NULL OR (isnan(V21) OR V21::VARCHAR IN ('nan', '-nan')) THEN 'V21' WHEN V22 IS NULL OR (isnan(V22) OR V22::VARCHAR IN ('nan', '-nan')) THEN 'V22' WHEN V23 IS NULL OR (isnan(V23) OR V23::VARCHAR IN ('nan', '-nan')) THEN 'V23' WHEN V24 IS NULL OR (isnan(V24) OR V24::VARCHAR IN ('nan', '-nan')) THEN 'V24' WHEN V25 IS NULL OR (isnan(V25) OR V25::VARCHAR IN ('nan', '-nan')) THEN 'V25' WHEN V26 IS NULL OR (isnan(V26) OR V26::VARCHAR IN ('nan', '-nan')) THEN 'V26' WHEN V27 IS NULL OR (isnan(V27) OR V27::VARCHAR IN ('nan', '-nan')) THEN 'V27' WHEN V28 IS NULL OR (isnan(V28) OR V28::VARCHAR IN ('nan', '-nan')) THEN 'V28' WHEN Amount IS NULL OR (isnan(Amount) OR Amount::VARCHAR IN ('nan', '-nan')) THEN 'Amount' WHEN Class IS NULL THEN 'Class' END AS null_col, CASE WHEN isinf(Time) THEN 'Time' WHEN isinf(V1) THEN 'V1' WHEN isinf(V2) THEN 'V2' WHEN isinf(V3) THEN 'V3' WHEN isinf(V4) THEN 'V4' WHEN isinf(V5) THEN 'V5' WHEN isinf(V6) THEN 'V6' WHEN isinf(V7) THEN 'V7' WHEN isinf(V8) THEN 'V8' WHEN isinf(V9) THEN 'V9' WHEN isinf(V10) THEN 'V10' WHEN isinf(V11) THEN 'V11' WHEN isinf(V12) THEN 'V12' WHEN isinf(V13) THEN 'V13' WHEN isinf(V14) THEN 'V14' WHEN isinf(V15) THEN 'V15' WHEN isinf(V16) THEN 'V16' WHEN isinf(V17) THEN 'V17' WHEN isinf(V18) THEN 'V18' WHEN isinf(V19) THEN 'V19' WHEN isinf(V20) THEN 'V20' WHEN isinf(V21) THEN 'V21' WHEN isinf(V22) THEN 'V22' WHEN isinf(V23) THEN 'V23' WHEN isinf(V24) THEN 'V24' WHEN isinf(V25) THEN 'V25' WHEN isinf(V26) THEN 'V26' WHEN isinf(V27) THEN 'V27' WHEN isinf(V28) THEN 'V28' WHEN isinf(Amount) THEN 'Amount' END AS inf_col, Amount, Class FROM tx
)
SELECT txn_id, snapshot,
       CASE WHEN null_col IS NOT NULL THEN 'null' WHEN inf_col IS NOT NULL THEN 'non_finite'
            WHEN Amount < 0 THEN 'negative_amount' ELSE 'bad_label' END AS reason,
       CASE WHEN null_col IS NOT NULL THEN null_col WHEN inf_col IS NOT NULL THEN inf_col
            WHEN Amount < 0 THEN 'Amount' ELSE 'Class' END AS "column"
FROM f
WHERE null_col IS NOT NULL OR inf_col IS NOT NULL OR Amount < 0 OR Class NOT IN (0, 1)
