"""DataFrame operators: tokens, stems, frequencies, weights, vectors, models, analytics."""
