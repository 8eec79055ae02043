"""Sources and sinks for messages, readings and results."""
