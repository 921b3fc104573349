"""Journey analytics over each parcel's ordered scans: routes, dwell times, routing loops and losses."""
