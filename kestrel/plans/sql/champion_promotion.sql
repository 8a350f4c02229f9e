-- Winners in order of end time; promoted when eligible and at least the best earlier eligible PR-AUC.
WITH g AS (
    SELECT *, coalesce(val_recall >= 0.8 AND val_precision >= 0.2, false) AS passes FROM model_runs
),
a AS (SELECT *, bool_or(passes) OVER (PARTITION BY job_id) AS any_pass FROM g),
r AS (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY val_pr_auc DESC NULLS LAST, val_f1 DESC NULLS LAST,
                                 val_recall DESC NULLS LAST, candidate_order, run_id) AS rn
    FROM a WHERE passes OR NOT any_pass
),
w AS (
    SELECT job_id, run_id, val_pr_auc, passes AS eligible,
           row_number() OVER (ORDER BY ended_at, job_id)::INTEGER AS version
    FROM r WHERE rn = 1
),
p AS (
    SELECT *, coalesce(eligible AND val_pr_auc >= coalesce(max(CASE WHEN eligible THEN val_pr_auc END) OVER (
              ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1.0), false) AS promoted
    FROM w
)
SELECT version, job_id, run_id, val_pr_auc, eligible, promoted,
       max(CASE WHEN promoted THEN version END) OVER (ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::INTEGER AS champion_version
FROM p
