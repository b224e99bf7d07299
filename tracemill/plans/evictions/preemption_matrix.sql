SELECT victim_priority, cause_priority, count(*) AS evictions, count(DISTINCT job_id) AS victim_jobs,
       count(*) / sum(count(*)) OVER (PARTITION BY victim_priority) AS share
FROM ({{plans/evictions/eviction_causes}})
GROUP BY victim_priority, cause_priority
