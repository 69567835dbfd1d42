-- Gaussian KDE of ages per cohort on one shared 100-point grid: ages counted per
-- (cohort, age), each count spread over the grid indexes 0..99, kernels summed.
WITH kept AS (
    SELECT bail_request_status, CAST(age AS DOUBLE) AS v
    FROM prepared WHERE age > 15 AND bail_request_status IN ('Completed', 'Bail Not Made')
), hist AS (
    SELECT bail_request_status, v, count(*) AS w,
           min(v) OVER () AS lo, max(v) OVER () AS hi
    FROM kept GROUP BY bail_request_status, v
), bw AS (
    SELECT bail_request_status, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM kept GROUP BY bail_request_status HAVING count(*) >= 2 AND stddev_samp(v) > 0
), spread AS (
    SELECT hist.*, bw.n, bw.h, unnest(range(0, 100)) AS i
    FROM hist JOIN bw USING (bail_request_status)
), points AS (
    SELECT *, CASE WHEN i = 99 THEN hi ELSE i * ((hi - lo) / 99) + lo END AS x FROM spread
)
SELECT bail_request_status, CAST(i AS INTEGER) AS grid_index, x AS age,
       sum(w * exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM points GROUP BY bail_request_status, i, x
