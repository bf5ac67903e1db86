"""End-to-end plans: the coverage report, model building and publishing."""
