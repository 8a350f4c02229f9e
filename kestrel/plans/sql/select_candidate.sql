-- Winner per job: gates first, then PR-AUC, F1, recall, declaration order.
WITH g AS (
    SELECT *, coalesce(val_recall >= 0.8 AND val_precision >= 0.2, false) AS passes FROM model_runs
),
a AS (SELECT *, bool_or(passes) OVER (PARTITION BY job_id) AS any_pass FROM g),
pool AS (SELECT * FROM a WHERE passes OR NOT any_pass),
r AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY val_pr_auc DESC NULLS LAST, val_f1 DESC NULLS LAST,
                                 val_recall DESC NULLS LAST, candidate_order, run_id) AS rn
    FROM pool
)
SELECT job_id, run_id AS winner_run_id, candidate AS winner_candidate,
       CASE WHEN any_pass THEN 'passed_gates' ELSE 'none_passed' END AS reason, passes AS eligible, val_pr_auc
FROM r WHERE rn = 1
