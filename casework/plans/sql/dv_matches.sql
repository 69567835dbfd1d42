-- Rows whose charge text in any slot contains a domestic-violence keyword, with the matching slots.
SELECT document_id, matched_slots FROM (
    SELECT document_id, CAST(list_concat(CASE WHEN coalesce(contains(lower(case1_charges), 'dom') OR contains(lower(case1_charges), 'dv'), false) THEN [1] ELSE [] END, CASE WHEN coalesce(contains(lower(case2_charges), 'dom') OR contains(lower(case2_charges), 'dv'), false) THEN [2] ELSE [] END, CASE WHEN coalesce(contains(lower(case3_charges), 'dom') OR contains(lower(case3_charges), 'dv'), false) THEN [3] ELSE [] END, CASE WHEN coalesce(contains(lower(case4_charges), 'dom') OR contains(lower(case4_charges), 'dv'), false) THEN [4] ELSE [] END) AS INTEGER[]) AS matched_slots FROM cleaned
) t WHERE len(matched_slots) > 0
