"""Structured Streaming jobs. They share cells, rules and scoring with the batch jobs."""
