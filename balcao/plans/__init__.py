"""End-to-end reports and configured batch jobs."""
