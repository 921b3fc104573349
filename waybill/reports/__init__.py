"""Analytical reports on carriers, merchants, facilities and lanes. Each returns a lazy DataFrame and writes nothing."""
