"""Statistical and ML models: price effects, regression, prediction, clustering, peer groups and facility linkage."""
