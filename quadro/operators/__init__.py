"""DataFrame-to-DataFrame operators: cohort consolidation, standardisation, reports."""
