"""DataFrame-to-DataFrame operators over a daily panel."""
