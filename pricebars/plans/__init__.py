"""Batch ETL jobs, each safe to rerun after an interruption."""
