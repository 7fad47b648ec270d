"""The cleaned layer, the three marts built on it and their downstream report datasets."""
