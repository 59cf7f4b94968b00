"""Build a dimensional warehouse from raw, denormalized order feeds with Spark."""

__version__ = "0.1.0"
