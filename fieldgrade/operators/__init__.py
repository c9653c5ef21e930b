"""DataFrame transformations. None of them loads a whole cohort into a single task."""
