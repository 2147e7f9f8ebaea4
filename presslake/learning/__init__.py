"""Models trained on the archive: text classification, volume forecasting and topic modeling."""
