SELECT * FROM (
    SELECT batch_id, dataset, stage, 'balance' AS rule_name, input_rows AS expected,
           output_rows + rejected_rows AS actual
    FROM audit_trail
    UNION ALL
    SELECT batch_id, dataset, stage, 'reject_split', invalid_rows + duplicate_rows, rejected_rows
    FROM audit_trail
    WHERE stage = 'silver' AND invalid_rows IS NOT NULL AND duplicate_rows IS NOT NULL
    UNION ALL
    SELECT s.batch_id, s.dataset, s.stage, 'handover', b.output_rows, s.input_rows
    FROM audit_trail s
    LEFT JOIN audit_trail b
        ON b.batch_id = s.batch_id AND b.dataset = s.dataset AND b.stage = 'bronze'
    WHERE s.stage = 'silver'
)
WHERE expected IS DISTINCT FROM actual
