"""General-purpose Spark utilities with no game or tournament logic."""
