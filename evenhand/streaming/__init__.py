"""Structured Streaming jobs that update audit tables with exactly-once semantics.

These jobs do not use watermarks. Outcomes and late filings can arrive months or years after
scoring, and dropping them would make the audit biased as well as incomplete.
"""
