"""DataFrame operators and MLlib-style stages of the engine."""
