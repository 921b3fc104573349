"""Graph analysis of the delivery network. Scans are aggregated in one pass into the graph that the algorithms use."""
