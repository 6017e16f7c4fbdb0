"""Machine learning models for prices and market trends, and a versioned model registry."""
