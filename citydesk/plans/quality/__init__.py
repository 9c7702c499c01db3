"""Data quality checks that report issues without failing the job."""
