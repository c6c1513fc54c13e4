"""End-to-end jobs and named queries over a data folder."""
