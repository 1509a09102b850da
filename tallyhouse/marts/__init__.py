"""Business data marts, each a function from warehouse DataFrames to a DataFrame. Metrics are not rounded."""
