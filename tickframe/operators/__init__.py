"""DataFrame operators: tick typing, front-month choice, OHLC bars, latest-fetch selection."""
