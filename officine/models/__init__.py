"""Machine learning and approximate models: prediction, segmentation, topics, competitors and entity resolution."""
