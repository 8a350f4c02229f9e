-- Run tracking in long form, 11 metrics per run.
SELECT run_id, job_id, model_type, metric, value FROM (
    SELECT run_id, job_id, candidate AS model_type, threshold,
           val_precision, val_recall, val_f1, val_roc_auc, val_pr_auc,
           test_precision, test_recall, test_f1, test_roc_auc, test_pr_auc
    FROM model_runs
) UNPIVOT INCLUDE NULLS (value FOR metric IN (
    threshold AS "threshold",
    val_precision AS validation_precision, val_recall AS validation_recall, val_f1 AS validation_f1,
    val_roc_auc AS validation_roc_auc, val_pr_auc AS validation_pr_auc,
    test_precision, test_recall, test_f1, test_roc_auc, test_pr_auc
))
