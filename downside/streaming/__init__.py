"""Continuous and incremental versions of the price pipeline.

Stateless steps (staging, CSV parsing) are Structured Streaming queries into
exactly-once file sinks.  Steps where a late row revises earlier results
(features, alerts, scores, the market summary) keep the landed history
by ticker bucket and year and, per micro-batch or run, recompute and replace
only the years that the new rows can change.
"""
