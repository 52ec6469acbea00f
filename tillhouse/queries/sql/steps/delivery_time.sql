SELECT TIMESTAMP '2026-07-01 02:00:00' AS instant
