-- Per run: whether it takes effect, and the latest rerun that supersedes a stopped run.
WITH runs AS (SELECT DISTINCT * FROM flow_runs),
reruns AS (
    SELECT retry_of AS run_id, arg_max(run_id, (started_at, run_id)) AS rerun
    FROM runs WHERE retry_of IS NOT NULL GROUP BY retry_of
)
SELECT r.run_id, r.state = 'COMPLETED' AS effective,
       CASE WHEN r.state IN ('FAILED', 'CRASHED') THEN x.rerun END AS superseded_by
FROM runs r LEFT JOIN reruns x ON x.run_id = r.run_id
