"""DataFrame-to-DataFrame operators over detections and locations."""
