"""Models trained on the logs: caller classification, load forecasting and expected latency."""
