"""Rankings and reports computed directly from a video service's raw export directory."""
