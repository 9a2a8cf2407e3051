"""Predictive models, trained and applied as Spark jobs."""
