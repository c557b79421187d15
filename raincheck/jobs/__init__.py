"""Batch jobs that connect query plans to tables and are safe to rerun or restart."""
