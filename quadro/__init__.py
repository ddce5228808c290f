"""Workforce analytics on Spark: monthly staff-register snapshots to cohort rosters and reports."""

from quadro.spec import DEFAULT_SPEC, CohortSpec

__all__ = ["CohortSpec", "DEFAULT_SPEC"]
