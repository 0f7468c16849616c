"""DataFrame transforms: parsing, cleaning, counters, stored counters, reports."""
