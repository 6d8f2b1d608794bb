"""Idempotent jobs that read and write paths. Each can be interrupted and rerun without losing or duplicating rows."""
