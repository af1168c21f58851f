"""Batch jobs that combine sources and operators and write tables and reports to an output folder."""
