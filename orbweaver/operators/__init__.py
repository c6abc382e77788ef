"""DataFrame-to-DataFrame operators: features, clustering, recommendation, trees."""
