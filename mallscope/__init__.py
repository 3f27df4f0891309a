"""Customer portraits and prospect recommendations for shopping malls, from mobile-network records."""

__version__ = "0.1.0"
