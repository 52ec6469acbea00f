CASE WHEN regexp_full_match($value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
THEN TRY_CAST(TRY_CAST($value AS DECIMAL(38, 22)) AS DECIMAL(18, 4)) END
