"""DataFrame building blocks: counts, ranks, baskets, models, metrics, merges."""
