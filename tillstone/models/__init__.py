"""Machine learning models. Predictive models train on months before the holdout cutoff and are evaluated after it."""
