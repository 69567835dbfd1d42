-- Per age cohort: n, mean, sample sd and Scott's-rule bandwidth.
SELECT bail_request_status, CAST(count(*) AS BIGINT) AS n, avg(age) AS mean_age,
       CASE WHEN count(*) >= 2 THEN stddev_samp(age) END AS sd,
       CASE WHEN count(*) >= 2 THEN stddev_samp(age) * pow(count(*), -0.2) END AS bandwidth
FROM prepared WHERE age > 15 AND bail_request_status IN ('Completed', 'Bail Not Made') GROUP BY bail_request_status
