"""News feed analytics: content engagement and user retention."""
