"""Appointment attendance features, audits, reports and models on Apache Spark."""

from turnout.study import DEFAULT_STUDY, Study

__all__ = ["DEFAULT_STUDY", "Study"]
