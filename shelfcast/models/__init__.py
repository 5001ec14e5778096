"""Per-series smoothing and regression models, and global models trained across products."""
