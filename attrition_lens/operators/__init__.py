"""DataFrame-to-DataFrame operators over employee records."""
