"""Machine learning models for scoring, segmentation and recommendations."""
