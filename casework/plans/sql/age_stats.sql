-- Min, mean (two decimals) and max age above 15 per bail request status.
SELECT bail_request_status, CAST(min(age) AS INTEGER) AS min_age,
       round_even(avg(age) * 100, 0) / 100 AS mean_age, CAST(max(age) AS INTEGER) AS max_age
FROM prepared WHERE age > 15 AND bail_request_status IS NOT NULL GROUP BY bail_request_status
