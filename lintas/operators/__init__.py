"""DataFrame -> DataFrame jobs, grouped by the part of the platform they serve."""
