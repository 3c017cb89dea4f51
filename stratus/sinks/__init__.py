"""Writers for results: JSON Lines, per-key outputs and partitioned stores."""
