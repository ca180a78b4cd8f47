"""Data quality reports and audits."""
