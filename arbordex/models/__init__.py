"""Models trained on the catalogue. Predictive models are evaluated on held-out articles."""
