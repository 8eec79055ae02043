"""Machine learning models trained on ten-second windows of readings."""
