-- Facility keys shared by two or more raw spellings.
SELECT facility_key, list_sort(list(facility)) AS variants, CAST(sum(n) AS BIGINT) AS n
FROM (
    SELECT facility, lower(trim(regexp_replace(facility, '\s+', ' ', 'g'))) AS facility_key, count(*) AS n
    FROM cleaned WHERE facility IS NOT NULL GROUP BY facility
) t GROUP BY facility_key HAVING count(*) >= 2
