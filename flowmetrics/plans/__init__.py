"""End-to-end batch jobs and dashboard reports."""
