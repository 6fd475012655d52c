"""Group-fairness audits of scores and binary decisions, as Spark jobs."""

from evenhand.spec import AuditSpec

__all__ = ["AuditSpec"]
