-- All requests by highest charge type.
SELECT charge_type, n,
       round_even(CAST(n AS DOUBLE) * 100 / CAST(sum(n) OVER () AS DOUBLE) * 10, 0) / 10 AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, charge_type) AS INTEGER) AS position
FROM (
    SELECT highest_offense AS charge_type, CAST(count(*) AS BIGINT) AS n
    FROM prepared WHERE highest_offense IS NOT NULL  GROUP BY highest_offense
) g
