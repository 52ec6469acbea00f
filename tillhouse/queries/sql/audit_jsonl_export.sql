SELECT * EXCLUDE (micros) FROM audit_trail
