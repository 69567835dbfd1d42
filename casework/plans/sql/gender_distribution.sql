-- Gender groups of posted and not-made requests.
WITH g AS (
    SELECT gender, bail_request_status, CAST(count(*) AS BIGINT) AS n
    FROM prepared WHERE bail_request_status IS NOT NULL GROUP BY gender, bail_request_status
), s AS (
    SELECT *, CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER (PARTITION BY bail_request_status) AS DOUBLE) AS pct
    FROM g
), k AS (
    SELECT *, sum(n) OVER (PARTITION BY gender) AS tn, sum(pct) OVER (PARTITION BY gender) AS tp
    FROM s WHERE bail_request_status IN ('Completed', 'Bail Not Made')
)
SELECT gender, bail_request_status, n, pct,
       CAST(dense_rank() OVER (ORDER BY tn DESC, gender) AS INTEGER) AS position_by_n,
       CAST(dense_rank() OVER (ORDER BY tp DESC, gender) AS INTEGER) AS position_by_pct
FROM k
