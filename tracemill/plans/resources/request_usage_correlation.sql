WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY resource ORDER BY requested)
               + (count(*) OVER (PARTITION BY resource, requested) - 1) / 2 AS requested_rank,
           rank() OVER (PARTITION BY resource ORDER BY used)
               + (count(*) OVER (PARTITION BY resource, used) - 1) / 2 AS used_rank
    FROM ({{plans/resources/task_request_vs_usage}})),
figures AS (
    SELECT resource, count(used) AS task_count, min(requested) < max(requested) AND min(used) < max(used) AS varies,
           corr(requested, used) AS by_value, corr(requested_rank, used_rank) AS by_rank
    FROM (VALUES ('cpu'), ('ram'), ('disk')) r(resource) LEFT JOIN ranked USING (resource)
    GROUP BY resource)
SELECT resource, task_count, if(varies, by_value, NULL) AS pearson, if(varies, by_rank, NULL) AS spearman
FROM figures
