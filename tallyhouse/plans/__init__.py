"""Model orchestration: the catalog, the warehouse that builds the models, and the nightly job."""
