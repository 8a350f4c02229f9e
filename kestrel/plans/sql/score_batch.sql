-- Every distinct transaction scored by the latest logistic run; null or NaN features give null.
WITH run AS (
    SELECT run_id, threshold, candidate FROM model_runs
    WHERE candidate = 'logistic_regression' AND run_id IN (SELECT run_id FROM model_terms)
    ORDER BY started_at DESC, run_id DESC LIMIT 1
),
terms AS (SELECT DISTINCT t.term, t.center, t.scale, t.weight FROM model_terms t JOIN run USING (run_id)),
tx AS (SELECT DISTINCT ON (txn_id) * FROM card_txns),
long AS (
    SELECT txn_id, term, x FROM (SELECT txn_id, Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount FROM tx)
    UNPIVOT INCLUDE NULLS (x FOR term IN (Time, V1, V2, V3, V4, V5, V6, V7, V8, V9, V10, V11, V12, V13, V14, V15, V16, V17, V18, V19, V20, V21, V22, V23, V24, V25, V26, V27, V28, Amount))
),
z AS (
    SELECT l.txn_id,
           CASE WHEN count(l.x) = 30 AND NOT bool_or((isnan(l.x) OR l.x::VARCHAR IN ('nan', '-nan')))
                THEN (SELECT weight FROM terms WHERE term = 'intercept') + sum(t.weight * (l.x - t.center) / t.scale) END AS z
    FROM long l JOIN terms t USING (term) GROUP BY l.txn_id
),
p AS (
    SELECT txn_id, CASE WHEN isnan(1.0 / (1.0 + exp(-z))) THEN NULL ELSE 1.0 / (1.0 + exp(-z)) END AS fraud_probability FROM z
)
SELECT txn_id, fraud_probability,
       CASE WHEN fraud_probability IS NULL THEN NULL WHEN fraud_probability >= (SELECT threshold FROM run) THEN 1 ELSE 0 END::INTEGER AS predicted_class,
       (SELECT threshold FROM run) AS threshold,
       (SELECT run_id FROM run) AS model_version,
       (SELECT candidate FROM run) AS model_type
FROM p
