-- Current means (skipping null and NaN) against the latest job's baseline.
WITH job AS (
    SELECT r.job_id FROM model_runs r WHERE r.job_id IN (SELECT job_id FROM drift_baselines)
    ORDER BY r.started_at DESC, r.job_id DESC LIMIT 1
),
base AS (
    SELECT DISTINCT feature, mean, std FROM drift_baselines
    WHERE job_id = (SELECT job_id FROM job) AND feature IN ('Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount')
),
cur AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
long AS (
    SELECT feature, x FROM (SELECT Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount FROM cur) UNPIVOT INCLUDE NULLS (x FOR feature IN (Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount))
),
means AS (SELECT feature, avg(x) FILTER (WHERE NOT (isnan(x) OR x::VARCHAR IN ('nan', '-nan'))) AS current_mean FROM long GROUP BY feature)
SELECT b.feature, b.mean AS reference_mean, b.std AS reference_std, m.current_mean,
       CASE WHEN b.std IS NULL THEN NULL ELSE abs(m.current_mean - b.mean) / greatest(b.std, 1e-9) END AS mean_shift_std_units,
       coalesce(b.std IS NOT NULL AND NOT isnan(abs(m.current_mean - b.mean) / greatest(b.std, 1e-9))
                AND abs(m.current_mean - b.mean) / greatest(b.std, 1e-9) >= 3, false) AS drift_flag
FROM base b LEFT JOIN means m USING (feature)
