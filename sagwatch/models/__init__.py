"""Statistical and machine learning models of settlement: trends, curves, scores and maps."""
