"""Batch jobs that write data: backlog lists, pulls, loads and the daily pipeline. All can be rerun safely."""
