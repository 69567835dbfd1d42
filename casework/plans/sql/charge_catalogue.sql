WITH pieces AS (
  SELECT DISTINCT row_no, closed, lower(trim(piece, E' \t\r\n')) AS charge
  FROM (SELECT row_number() OVER () AS row_no,
               coalesce(request_status = 'Completed' AND bail_status IN ('Returned', 'Partial Return', 'Eligible for Return', 'Final Forfeit'), false) AS closed,
               unnest(regexp_split_to_array(concat_ws(E'\n', case1_charges, case2_charges, case3_charges, case4_charges), E'; |, |\n')) AS piece
        FROM cleaned) s
)
SELECT charge, count(*) AS n_requests, count(*) FILTER (closed) AS n_closed, charge LIKE '%dom%' OR charge LIKE '%dv%' AS is_dv
FROM pieces WHERE charge != '' GROUP BY charge
