"""Daily TF-IDF sentiment classifiers with MLlib."""
