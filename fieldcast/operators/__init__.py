"""DataFrame operators for cleaning, encoding, model training and evaluation."""
