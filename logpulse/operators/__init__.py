"""DataFrame transforms: lines, user records, counters, windows and archive cells."""
