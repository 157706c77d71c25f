"""Batch jobs that connect operators to storage: publish, cleanse, validate, report and maintain."""
