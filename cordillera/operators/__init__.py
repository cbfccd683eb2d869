"""General operators: merges, profiles, audits, dense numbering and sketches."""
