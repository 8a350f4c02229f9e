-- Split sizes by the rule: test ceil(0.2 n), validation ceil(0.2 m); fraud shares rounded half up.
WITH v AS (SELECT DISTINCT ON (txn_id) * FROM card_txns WHERE (isfinite(Time) AND Time::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V1) AND V1::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V2) AND V2::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V3) AND V3::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V4) AND V4::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V5) AND V5::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V6) AND V6::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V7) AND V7::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V8) AND V8::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V9) AND V9::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V10) AND V10::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V11) AND V11::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V12) AND V12::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V13) AND V13::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V14) AND V14::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V15) AND V15::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V16) AND V16::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V17) AND V17::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V18) AND V18::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V19) AND V19::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V20) AND V20::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V21) AND V21::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V22) AND V22::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V23) AND V23::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V24) AND V24::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V25) AND V25::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V26) AND V26::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V27) AND V27::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V28) AND V28::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(Amount) AND Amount::VARCHAR NOT IN ('nan', '-nan')) AND Amount >= 0 AND Class IN (0, 1)),
c AS (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE Class = 1)::BIGINT AS p FROM v),
t AS (SELECT n, p, ceil(0.2 * n)::BIGINT AS tn FROM c),
t2 AS (SELECT *, ((2 * p * tn + n) // (2 * n))::BIGINT AS tp FROM t),
m AS (SELECT *, n - tn AS mn, p - tp AS mp FROM t2),
m2 AS (SELECT *, ceil(0.2 * mn)::BIGINT AS vn FROM m),
m3 AS (SELECT *, ((2 * mp * vn + mn) // (2 * mn))::BIGINT AS vp FROM m2)
SELECT 'train' AS split, mn - vn AS rows, mp - vp AS positives, (mn - vn) - (mp - vp) AS negatives FROM m3
UNION ALL SELECT 'validation', vn, vp, vn - vp FROM m3
UNION ALL SELECT 'test', tn, tp, tn - tp FROM m3
