"""DataFrame building blocks shared by the reports and the maintenance jobs."""
