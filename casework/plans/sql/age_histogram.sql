-- Rows per whole age above 15 and bail request status.
SELECT bail_request_status, CAST(age AS INTEGER) AS age, CAST(count(*) AS BIGINT) AS n
FROM prepared WHERE age > 15 AND bail_request_status IS NOT NULL GROUP BY bail_request_status, age
