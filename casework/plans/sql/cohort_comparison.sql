-- Posted and not-made requests side by side, per characteristic and value.
WITH rows AS (
    SELECT CASE WHEN c.request_status = 'Bail Not Made' THEN 'b' ELSE 'a' END AS cohort,
           UNNEST(['gender', 'race', 'highest_offense', 'employment_status', 'homelessness', 'facility']) AS characteristic,
           UNNEST([CASE WHEN c.gender IN ('Cis Man', 'Male') THEN 'Male' WHEN c.gender IN ('Cis Woman', 'Female') THEN 'Female' ELSE 'Unknown/Other' END,
                   CASE WHEN c.race IN ('Black', 'White', 'Hispanic/Latinx') THEN c.race ELSE 'Unknown/Other' END,
                   CASE WHEN 'Felony' IN (c.case1_charge_type, c.case2_charge_type, c.case3_charge_type, c.case4_charge_type)
                          OR 'Felony & Misdemeanor' IN (c.case1_charge_type, c.case2_charge_type, c.case3_charge_type, c.case4_charge_type)
                        THEN 'Felony' ELSE c.case1_charge_type END,
                   c.employment_status, c.homelessness, c.facility]) AS value
    FROM cleaned c
    WHERE c.request_status IN ('Completed', 'New', 'In Process', 'New or In Process', 'Bail Not Made')
), counted AS (
    SELECT characteristic, value, COUNT(*) FILTER (cohort = 'a') AS a, COUNT(*) FILTER (cohort = 'b') AS b
    FROM rows WHERE value IS NOT NULL GROUP BY ALL
)
SELECT characteristic, value,
       a AS n_completed, a * 100.0::DOUBLE / NULLIF(SUM(a) OVER (PARTITION BY characteristic), 0) AS pct_completed,
       b AS n_not_made, b * 100.0::DOUBLE / NULLIF(SUM(b) OVER (PARTITION BY characteristic), 0) AS pct_not_made,
       ROW_NUMBER() OVER (ORDER BY characteristic, value)::INTEGER AS position
FROM counted
