"""Statistical models of results, market values and playing styles, fitted with Spark MLlib."""
