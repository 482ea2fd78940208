"""Machine learning jobs on historical inspections: prediction, forecasting, clustering and topic modeling."""
