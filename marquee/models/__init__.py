"""Models built on chart history: film and day effects, record linkage, label prediction, forecasting and clustering."""
