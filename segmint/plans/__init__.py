"""Domain jobs of the segmentation pipeline."""
