-- Serving metadata of each run.
WITH c AS (SELECT run_id, count(DISTINCT term) AS n FROM model_terms WHERE term <> 'intercept' GROUP BY run_id)
SELECT r.run_id, r.candidate AS model_type, r.threshold, c.n::INTEGER AS feature_count,
       coalesce(c.n = 30 AND r.threshold IS NOT NULL, false) AS servable, r.job_id, r.snapshot, r.ended_at AS trained_at
FROM model_runs r LEFT JOIN c USING (run_id)
