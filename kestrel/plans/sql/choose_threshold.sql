-- Best grid point by (passes, f1, recall, precision), lowest threshold on ties.
WITH run AS (
    SELECT run_id, threshold, candidate FROM model_runs
    WHERE candidate = 'logistic_regression' AND run_id IN (SELECT run_id FROM model_terms)
    ORDER BY started_at DESC, run_id DESC LIMIT 1
),
terms AS (SELECT DISTINCT t.term, t.center, t.scale, t.weight FROM model_terms t JOIN run USING (run_id)),
valid AS (
    SELECT DISTINCT ON (txn_id) * FROM card_txns WHERE (isfinite(Time) AND Time::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V1) AND V1::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V2) AND V2::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V3) AND V3::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V4) AND V4::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V5) AND V5::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V6) AND V6::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V7) AND V7::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V8) AND V8::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V9) AND V9::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V10) AND V10::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V11) AND V11::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V12) AND V12::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V13) AND V13::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V14) AND V14::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V15) AND V15::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V16) AND V16::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V17) AND V17::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V18) AND V18::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V19) AND V19::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V20) AND V20::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V21) AND V21::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V22) AND V22::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V23) AND V23::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V24) AND V24::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V25) AND V25::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V26) AND V26::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V27) AND V27::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(V28) AND V28::VARCHAR NOT IN ('nan', '-nan')) AND (isfinite(Amount) AND Amount::VARCHAR NOT IN ('nan', '-nan')) AND Amount >= 0 AND Class IN (0, 1)
),
long AS (
    UNPIVOT (SELECT txn_id, Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount FROM valid) ON Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount INTO NAME term VALUE x
),
scored AS (
    SELECT v.txn_id, v.snapshot, v.Class,
           1.0 / (1.0 + exp(-((SELECT weight FROM terms WHERE term = 'intercept') + s.z))) AS p
    FROM valid v JOIN (
        SELECT l.txn_id, sum(t.weight * (l.x - t.center) / t.scale) AS z
        FROM long l JOIN terms t USING (term) GROUP BY l.txn_id
    ) s USING (txn_id)
),
grid AS (
    SELECT i, CASE WHEN i = 180 THEN 0.95 ELSE i * (0.9 / 180) + 0.05 END AS threshold
    FROM range(0, 181) r(i)
),
cells AS (
    SELECT g.i, g.threshold,
           count(*) FILTER (WHERE s.Class = 0 AND s.p < g.threshold) AS tn,
           count(*) FILTER (WHERE s.Class = 0 AND s.p >= g.threshold) AS fp,
           count(*) FILTER (WHERE s.Class = 1 AND s.p < g.threshold) AS fn,
           count(*) FILTER (WHERE s.Class = 1 AND s.p >= g.threshold) AS tp
    FROM grid g, scored s GROUP BY g.i, g.threshold
),
metrics AS (
    SELECT i::INTEGER AS i, threshold, tn, fp, fn, tp,
           coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
    FROM cells
),
ranked AS (
    SELECT *, recall >= 0.8 AND precision >= 0.2 AS passes FROM metrics
)
SELECT threshold, tn, fp, fn, tp, precision, recall, f1, passes AS eligible, fp AS false_alarms, fn AS missed
FROM ranked
ORDER BY passes DESC, f1 DESC, recall DESC, precision DESC, threshold ASC
LIMIT 1
