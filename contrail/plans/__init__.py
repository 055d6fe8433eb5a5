"""End-to-end jobs: cleaning, staging, warehouse loads, reports and checks."""
