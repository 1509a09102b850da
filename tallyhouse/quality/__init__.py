"""Data quality: declarative checks and their runner, statistical expectations, freshness checks and guards."""
