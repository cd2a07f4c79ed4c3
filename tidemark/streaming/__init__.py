"""Structured Streaming jobs: prices, features and the signal backtest kept current as rows arrive."""
