"""Models fitted across all series with MLlib, and the experiments that compare them."""
