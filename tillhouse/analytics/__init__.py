"""Data marts, reports and models built on fact tables and the audit trail."""
