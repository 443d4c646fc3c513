"""End-to-end jobs: ingest, silver refresh and gold build."""
