"""Machine learning models, trained on data available at a cutoff date and evaluated on later outcomes."""
