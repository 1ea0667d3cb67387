"""Single-stage jobs on a keyed message stream: routing, stateful processing and windowing."""
