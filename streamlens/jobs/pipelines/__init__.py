"""Common configurations of the streaming pipeline, and the load generators that feed it."""
