"""Models that turn a prompt into a JSON reply, and provider selection."""
