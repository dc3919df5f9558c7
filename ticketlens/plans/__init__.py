"""Table-level plans: staging, model tables, reports, subscription loading and learning."""
