"""DataFrame-to-DataFrame operators of growth accounting."""
