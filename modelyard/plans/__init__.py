"""End-to-end jobs: ordered, resumable steps from raw tables to a registered model."""
