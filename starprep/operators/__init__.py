"""Generic, skew-resistant DataFrame operators with no listing-specific logic."""
