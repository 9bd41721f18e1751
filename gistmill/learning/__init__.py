"""Models trained on the dataset: POS tagging, lemmatization, latent semantic analysis, topics and summary baselines."""
