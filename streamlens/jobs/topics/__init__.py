"""Read topic dumps, track consumer progress and audit message delivery."""
