-- Release window of each weekly run, and whether the run listed exactly that window.
WITH w AS (
    SELECT DISTINCT run_id, CAST(timezone('UTC', scheduled_for) AS DATE) AS run_date
    FROM flow_runs WHERE flow = 'weekly'
)
SELECT run_id, run_date, CAST(run_date - INTERVAL 6 DAY AS DATE) AS date_from, run_date AS date_to,
       EXISTS (SELECT 1 FROM listing_pages l WHERE l.run_id = w.run_id
               AND l.date_from = CAST(w.run_date - INTERVAL 6 DAY AS DATE) AND l.date_to = w.run_date) AS listed
FROM w
