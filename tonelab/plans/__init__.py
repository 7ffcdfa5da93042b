"""End-to-end plans: featurisation shared by the jobs, evaluation and prediction."""
