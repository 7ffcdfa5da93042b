"""Column-level functions: text normalisation, tokens, hashing, weights, vectors."""
