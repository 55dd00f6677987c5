"""K-means clustering of 2D points and higher-dimensional vectors."""
