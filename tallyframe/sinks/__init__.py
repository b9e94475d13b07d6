"""Text, bucketed and versioned outputs."""
