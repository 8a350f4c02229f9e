-- Row-by-row sliding window of the last 500 rows, scored at every 100th row.
WITH job AS (
    SELECT r.job_id FROM model_runs r WHERE r.job_id IN (SELECT job_id FROM drift_baselines)
    ORDER BY r.started_at DESC, r.job_id DESC LIMIT 1
),
base AS (
    SELECT DISTINCT feature, mean, std FROM drift_baselines
    WHERE job_id = (SELECT job_id FROM job) AND feature IN ('Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount')
),
v AS (
    SELECT DISTINCT ON (txn_id) * FROM card_txns
    WHERE snapshot = 'backfill/2026-03/full-extract.csv' AND (isfinite(Time) AND Time::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V1) AND V1::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V2) AND V2::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V3) AND V3::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V4) AND V4::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V5) AND V5::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V6) AND V6::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V7) AND V7::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V8) AND V8::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V9) AND V9::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V10) AND V10::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V11) AND V11::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V12) AND V12::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V13) AND V13::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V14) AND V14::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V15) AND V15::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V16) AND V16::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V17) AND V17::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V18) AND V18::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V19) AND V19::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V20) AND V20::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V21) AND V21::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V22) AND V22::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V23) AND V23::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V24) AND V24::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V25) AND V25::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V26) AND V26::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V27) AND V27::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V28) AND V28::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(Amount) AND Amount::VARCHAR NOT IN ('nan', '-nan')) AND Amount >= 0 AND Class IN (0, 1)
),
ordered AS (SELECT *, row_number() OVER (ORDER BY Time, txn_id) AS k FROM v),
long AS (UNPIVOT (SELECT k, Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount FROM ordered) ON Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount INTO NAME feature VALUE x),
win AS (
    SELECT k, feature, avg(x) OVER (PARTITION BY feature ORDER BY k ROWS BETWEEN 499 PRECEDING AND CURRENT ROW) AS current_mean
    FROM long
)
SELECT w.k AS checkpoint, w.feature, least(w.k, 500)::INTEGER AS window_rows, b.mean AS reference_mean, w.current_mean,
       CASE WHEN b.std IS NULL THEN NULL ELSE abs(w.current_mean - b.mean) / greatest(b.std, 1e-9) END AS mean_shift_std_units,
       coalesce(abs(w.current_mean - b.mean) / greatest(b.std, 1e-9) >= 3 AND b.std IS NOT NULL, false) AS drift_flag
FROM win w JOIN base b USING (feature)
WHERE w.k % 100 = 0
