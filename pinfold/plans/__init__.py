"""Batch jobs. Each chains operators, writes tables and is safe to rerun after an interruption."""
