"""The click reports kept up to date over streams, with Structured Streaming."""
