"""DataFrame transformations from raw pages and hits to model inputs and results."""
