"""Loan jobs: application ingestion, scoring, decisioning and portfolio monitoring."""
