"""Batch jobs that load deliveries, update stored tables and publish reports."""
