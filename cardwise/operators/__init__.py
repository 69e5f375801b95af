"""DataFrame operators of the segmentation, grouped by concern."""
