"""End-to-end jobs: the listening model, the mart build and the report jobs."""
