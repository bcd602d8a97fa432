"""DataFrame-to-DataFrame operators; they know nothing of where tables are stored."""
