"""Campaign, visitor, cohort and approximate audience analyses that complement the marts."""
