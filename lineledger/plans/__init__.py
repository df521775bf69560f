"""The jobs: staging tables, the monthly snapshot, history operations and reports."""
