CASE WHEN regexp_full_match($value, '(?s) *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?')
      AND ltrim($value, ' ')[1:4] BETWEEN '1678' AND '2261'
THEN TRY_CAST(ltrim($value, ' ')[1:10] AS DATE) END
