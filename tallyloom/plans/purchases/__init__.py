"""Purchase analytics: sales, customers and market basket analysis."""
