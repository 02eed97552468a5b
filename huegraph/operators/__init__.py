"""DataFrame operators: histograms, graphs, statistics and data-quality reports."""
