"""DataFrame-to-DataFrame transforms: the operators of the tweet pipeline."""
