"""DataFrame-in, DataFrame-out operators of the similarity jobs."""
