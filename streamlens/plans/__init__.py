"""The configurable streaming job: a source, a chain of map stages, an optional window, and a sink."""
