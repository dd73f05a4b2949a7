"""DataFrame operators: history joins, statistics, maxima, scores and rankings."""
