SELECT dataset, line_no, record_id, verdict AS reject_kind,
       if(verdict = 'invalid', reasons, NULL) AS reasons
FROM judged_lines
WHERE verdict <> 'kept'
